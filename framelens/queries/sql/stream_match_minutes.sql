SELECT match_id, date_trunc('minute', timezone('UTC', recorded_at)) AS minute_start,
       count(*) AS n_frames, avg(ball_speed) AS mean_ball_speed,
       avg(team_a_avg_boost) AS mean_boost_a, avg(team_b_avg_boost) AS mean_boost_b,
       min(dist_to_goal_a) AS min_dist_to_goal_a, min(dist_to_goal_b) AS min_dist_to_goal_b
FROM (${fed_features}) WHERE match_id IS NOT NULL AND recorded_at IS NOT NULL GROUP BY ALL

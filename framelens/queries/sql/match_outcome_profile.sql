SELECT match_id, count(*) AS n_frames, count(DISTINCT play_id) AS n_plays,
       avg(100e0 * label_a) FILTER (label_a IN (0, 1)) AS pos_a_pct,
       avg(100e0 * label_b) FILTER (label_b IN (0, 1)) AS pos_b_pct,
       median(ball_speed) AS median_ball_speed,
       avg(team_a_avg_boost) AS mean_boost_a, avg(team_b_avg_boost) AS mean_boost_b
FROM (${frame_features}) WHERE match_id IS NOT NULL GROUP BY match_id

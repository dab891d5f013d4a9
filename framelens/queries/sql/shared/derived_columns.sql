ball_speed, dist_to_goal_a, dist_to_goal_b, team_a_avg_boost, team_b_avg_boost,
team_a_avg_y, team_b_avg_y, team_a_min_dist, team_b_min_dist

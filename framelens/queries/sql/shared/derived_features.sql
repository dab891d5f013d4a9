sqrt(ball_vel_x ^ 2 + ball_vel_y ^ 2 + ball_vel_z ^ 2) AS ball_speed,
sqrt(ball_pos_x ^ 2 + (ball_pos_y - 102.5e0) ^ 2 + ball_pos_z ^ 2) AS dist_to_goal_a,
sqrt(ball_pos_x ^ 2 + (ball_pos_y + 102.5e0) ^ 2 + ball_pos_z ^ 2) AS dist_to_goal_b,
list_avg([p0_boost, p1_boost, p2_boost]) AS team_a_avg_boost,
list_avg([p3_boost, p4_boost, p5_boost]) AS team_b_avg_boost,
list_avg([p0_pos_y, p1_pos_y, p2_pos_y]) AS team_a_avg_y,
list_avg([p3_pos_y, p4_pos_y, p5_pos_y]) AS team_b_avg_y,
least(
  sqrt((ball_pos_x - p0_pos_x) ^ 2 + (ball_pos_y - p0_pos_y) ^ 2 + (ball_pos_z - p0_pos_z) ^ 2),
  sqrt((ball_pos_x - p1_pos_x) ^ 2 + (ball_pos_y - p1_pos_y) ^ 2 + (ball_pos_z - p1_pos_z) ^ 2),
  sqrt((ball_pos_x - p2_pos_x) ^ 2 + (ball_pos_y - p2_pos_y) ^ 2 + (ball_pos_z - p2_pos_z) ^ 2)
) AS team_a_min_dist,
least(
  sqrt((ball_pos_x - p3_pos_x) ^ 2 + (ball_pos_y - p3_pos_y) ^ 2 + (ball_pos_z - p3_pos_z) ^ 2),
  sqrt((ball_pos_x - p4_pos_x) ^ 2 + (ball_pos_y - p4_pos_y) ^ 2 + (ball_pos_z - p4_pos_z) ^ 2),
  sqrt((ball_pos_x - p5_pos_x) ^ 2 + (ball_pos_y - p5_pos_y) ^ 2 + (ball_pos_z - p5_pos_z) ^ 2)
) AS team_b_min_dist

event_time, ball_pos_x, ball_pos_y, ball_pos_z, ball_vel_x, ball_vel_y, ball_vel_z,
p0_pos_x, p0_pos_y, p0_pos_z, p0_boost, p1_pos_x, p1_pos_y, p1_pos_z, p1_boost,
p2_pos_x, p2_pos_y, p2_pos_z, p2_boost, p3_pos_x, p3_pos_y, p3_pos_z, p3_boost,
p4_pos_x, p4_pos_y, p4_pos_z, p4_boost, p5_pos_x, p5_pos_y, p5_pos_z, p5_boost,
boost0_timer, boost1_timer, boost2_timer, boost3_timer, boost4_timer, boost5_timer,
team_a_scoring_within_10sec, team_b_scoring_within_10sec

ball_pos_x, ball_pos_y, ball_pos_z, ball_vel_x, ball_vel_y, ball_vel_z,
${derived_columns},
event_time, p0_boost, p1_boost, p2_boost, p3_boost, p4_boost, p5_boost,
boost0_timer, boost1_timer, boost2_timer, boost3_timer, boost4_timer, boost5_timer

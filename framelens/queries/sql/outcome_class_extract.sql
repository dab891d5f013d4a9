SELECT frame_id, match_id, ball_pos_x, ball_pos_y, ball_pos_z, ball_speed, 'Score' AS outcome
FROM (${frame_features}) WHERE label_a = 1

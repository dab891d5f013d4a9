SELECT frame_id, match_id, play_id,
       team_a_scoring_within_10sec AS label_a, team_b_scoring_within_10sec AS label_b,
       ${finite_measurements}
FROM frames

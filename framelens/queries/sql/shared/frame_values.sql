SELECT frame_id, match_id, label_a AS label, ${one_row_per_feature} FROM (${frame_features})

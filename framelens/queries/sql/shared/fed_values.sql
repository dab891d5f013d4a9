SELECT frame_id, match_id, NULL::INTEGER AS label, ${one_row_per_feature} FROM (${fed_features})

SELECT frame_id, ${derived_columns} FROM (${frame_features})

SELECT frame_id, match_id, timezone('UTC', recorded_at) AS recorded_at, ${derived_columns}
FROM (${fed_features})

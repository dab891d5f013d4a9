SELECT frame_id,
       coalesce(COLUMNS(* EXCLUDE (frame_id)), median(COLUMNS(* EXCLUDE (frame_id))) OVER ())
FROM (SELECT frame_id, ${feature_columns} FROM (${frame_features}))

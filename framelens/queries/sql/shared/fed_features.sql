SELECT *, ${derived_features}
FROM (SELECT DISTINCT frame_id, match_id, recorded_at, ${finite_measurements} FROM frame_feed)

WITH ${chart_binning}
SELECT frame_id, max(bin) FILTER (feature = 'dist_to_goal_a') AS dist_a_bin,
       max(bin) FILTER (feature = 'dist_to_goal_b') AS dist_b_bin,
       max(bin) FILTER (feature = 'event_time') AS time_bin
FROM frames LEFT JOIN binned USING (frame_id) GROUP BY frame_id

SELECT frame_id,
       list((coalesce(value, median) - mean) / scale ORDER BY feature_no) AS features,
       (count(*) - count(value))::INTEGER AS n_filled
FROM (${fed_values}) JOIN (${feature_statistics}) USING (feature, feature_no)
GROUP BY frame_id

WITH ${chart_binning},
targets AS (
  SELECT *, if(feature = 'dist_to_goal_a', 'A', 'B') AS target,
         if(feature = 'dist_to_goal_a', label_a, label_b) AS label
  FROM binned WHERE feature <> 'event_time'
)
SELECT target, ${rate_columns}
FROM targets JOIN bins USING (feature, bin) WHERE label IN (0, 1) GROUP BY ALL

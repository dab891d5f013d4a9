to_bin AS (
  SELECT frame_id, label_a, label_b,
         unnest(['dist_to_goal_a', 'dist_to_goal_b', 'event_time']) AS feature,
         unnest([25, 25, 30]) AS k,
         unnest([dist_to_goal_a, dist_to_goal_b, event_time]) AS value
  FROM (${frame_features})
),
${binning}

SELECT frame_id, unnest(['team_a_avg_boost', 'team_b_avg_boost']) AS feature,
       unnest([label_a, label_b]) AS label, unnest([team_a_avg_boost, team_b_avg_boost]) AS value
FROM (${frame_features})

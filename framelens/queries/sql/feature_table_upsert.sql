WITH archived AS (${frame_features}),
fed AS (${fed_features}),
known AS (
  SELECT frame_id, match_id, ${derived_columns} FROM fed
  UNION ALL
  SELECT frame_id, match_id, ${derived_columns} FROM archived ANTI JOIN fed USING (frame_id)
)
SELECT known.*, revision,
       if(revision IS NULL, label_a, team_a_scoring_within_10sec) AS team_a_scoring_within_10sec,
       if(revision IS NULL, label_b, team_b_scoring_within_10sec) AS team_b_scoring_within_10sec
FROM known LEFT JOIN archived USING (frame_id) LEFT JOIN (${current_verdicts}) USING (frame_id)

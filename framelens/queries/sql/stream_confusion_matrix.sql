WITH judged AS (
  SELECT model, frame_id, team_a_scoring_within_10sec AS label, prediction
  FROM (${stream_goal_scores}) JOIN (${current_verdicts}) USING (frame_id)
),
matrix_cells AS (
  SELECT model, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS prediction
  FROM (SELECT model FROM saved_trees UNION SELECT model FROM saved_coefficients)
)
SELECT model, label, prediction, count(frame_id) AS n
FROM matrix_cells LEFT JOIN judged USING (model, label, prediction) GROUP BY ALL

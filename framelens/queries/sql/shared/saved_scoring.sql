-- Recursive common table expressions over inputs(frame_id, match_id, label, feature, value).
filled AS MATERIALIZED (
  SELECT frame_id, match_id, label, feature, coalesce(value, fill_value) AS value, centre, spread
  FROM inputs JOIN saved_inputs USING (feature)
),
visits AS (
  SELECT frame_id, match_id, label, 1::BIGINT AS node,
         unnest((SELECT list(model) FROM saved_trees WHERE node = 1)) AS model
  FROM (SELECT DISTINCT frame_id, match_id, label FROM filled)
  UNION ALL
  SELECT frame_id, visits.match_id, visits.label, 2 * node + (value > threshold)::INTEGER, model
  FROM visits JOIN saved_trees USING (model, node) JOIN filled USING (frame_id, feature)
),
tree_scores AS (
  SELECT model, 'tree' AS kind, frame_id, match_id, label, node AS leaf, a / (a + b) AS score,
         (score > 0.5)::INTEGER AS prediction
  FROM visits JOIN (${weighted_nodes}) USING (model, node) WHERE feature = ''
),
margins AS (
  SELECT terms.model, frame_id, match_id, label,
         any_value(intercepts.coefficient)
           + sum(terms.coefficient * (value - centre) / spread ORDER BY feature) AS margin
  FROM filled
  JOIN saved_coefficients AS terms ON terms.term = feature
  JOIN saved_coefficients AS intercepts
    ON intercepts.model = terms.model AND intercepts.term = 'intercept'
  GROUP BY ALL
),
logistic_scores AS (
  SELECT model, 'logistic' AS kind, frame_id, match_id, label, 1 / (1 + exp(-margin)) AS score,
         (margin > 0)::INTEGER AS prediction
  FROM margins
),
scores AS (SELECT * FROM tree_scores UNION ALL BY NAME SELECT * FROM logistic_scores)

WITH masses AS (SELECT model, node, feature, a * b / (a + b) AS mass FROM (${weighted_nodes})),
splits AS (
  SELECT parent.model, parent.feature, parent.mass - sum(child.mass) AS decrease
  FROM masses AS parent
  JOIN masses AS child ON child.model = parent.model AND child.node // 2 = parent.node
  GROUP BY parent.model, parent.node, parent.feature, parent.mass
),
candidates AS (
  SELECT model, unnest((SELECT list(feature) FROM saved_inputs)) AS feature
  FROM saved_trees WHERE node = 1
),
importances AS (
  SELECT model, feature, count(decrease)::INTEGER AS n_splits,
         coalesce(sum(decrease) / nullif(sum(sum(decrease)) OVER (PARTITION BY model), 0), 0)
           AS importance
  FROM candidates LEFT JOIN splits USING (model, feature) GROUP BY model, feature
)
SELECT *, row_number() OVER (PARTITION BY model ORDER BY importance DESC, feature)::INTEGER AS rank
FROM importances

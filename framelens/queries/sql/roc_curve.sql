WITH steps AS (
  SELECT model, score, sum(1 - label) AS neg, sum(label) AS pos FROM (${usable_scores}) GROUP BY ALL
),
points AS (
  SELECT model, (sum(neg) OVER downward)::BIGINT AS fp, (sum(pos) OVER downward)::BIGINT AS tp,
         score AS threshold, sum(neg) OVER whole AS n_neg, sum(pos) OVER whole AS n_pos
  FROM steps
  WINDOW whole AS (PARTITION BY model), downward AS (PARTITION BY model ORDER BY score DESC)
  QUALIFY n_neg > 0 AND n_pos > 0
      AND (row_number() OVER downward = 1
           OR [neg, pos] IS DISTINCT FROM lead([neg, pos]) OVER downward)
)
SELECT model, fp, tp, threshold, fp / n_neg AS fpr, tp / n_pos AS tpr FROM points
UNION ALL
SELECT DISTINCT model, 0, 0, NULL, 0e0, 0e0 FROM points

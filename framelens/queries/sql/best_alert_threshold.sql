WITH points AS (
  SELECT model, label, score AS threshold,
         sum(label) OVER downward / count(*) OVER downward AS "precision",
         sum(label) OVER downward / sum(label) OVER whole AS recall,
         2 * sum(label) OVER downward / (count(*) OVER downward + sum(label) OVER whole) AS f1
  FROM (${usable_scores})
  WINDOW whole AS (PARTITION BY model), downward AS (PARTITION BY model ORDER BY score DESC)
)
SELECT model, threshold, "precision", recall, f1,
       avg("precision") OVER (PARTITION BY model) AS average_precision
FROM points WHERE label = 1
QUALIFY row_number() OVER (PARTITION BY model ORDER BY f1 DESC, threshold DESC) = 1

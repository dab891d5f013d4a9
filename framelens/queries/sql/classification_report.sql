WITH classes AS (
  SELECT model, class, count(*) FILTER (label = class AND prediction = class) AS hits,
         count(*) FILTER (label = class) AS support,
         coalesce(hits / nullif(count(*) FILTER (prediction = class), 0), 0) AS p,
         coalesce(hits / nullif(support, 0), 0) AS r,
         coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
  FROM (SELECT *, unnest([0, 1]) AS class FROM (${usable_scores})) GROUP BY model, class
)
SELECT model, if(class = 1, 'Score', 'No Score') AS item, p AS "precision", r AS recall, f AS f1,
       support
FROM classes
UNION ALL
SELECT model, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model
UNION ALL
SELECT model, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes GROUP BY model
UNION ALL
SELECT model, 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
       sum(f * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model

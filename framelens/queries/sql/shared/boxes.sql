-- Common table expressions over samples(feature, label, value, ...).
usable AS (SELECT * FROM samples WHERE label IN (0, 1) AND value IS NOT NULL),
quartiles AS (
  SELECT feature, label, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM usable GROUP BY ALL
),
sided AS (
  SELECT *, CASE WHEN value < q1 - 1.5e0 * (q3 - q1) - 1e-9 THEN 'low'
                 WHEN value > q3 + 1.5e0 * (q3 - q1) + 1e-9 THEN 'high' END AS side
  FROM usable JOIN quartiles USING (feature, label)
),
boxes AS (
  SELECT feature, label, count(*) AS n, least(min(value) FILTER (side IS NULL), q1) AS whisker_lo,
         q1, median, q3, greatest(max(value) FILTER (side IS NULL), q3) AS whisker_hi,
         count(side) AS n_outliers
  FROM sided GROUP BY feature, label, q1, median, q3
)

WITH samples AS (SELECT * FROM (${frame_values}) WHERE label IN (0, 1)),
medians AS (SELECT feature, median(value) AS median FROM samples GROUP BY feature),
counts AS (
  SELECT feature, coalesce(value, median) AS x, sum(label) AS pos, sum(1 - label) AS neg
  FROM samples JOIN medians USING (feature) GROUP BY ALL
),
cuts AS (
  SELECT feature, (x + lead(x) OVER upward) / 2 AS threshold,
         (sum(pos + neg) OVER upward)::BIGINT AS n_left, (sum(pos) OVER upward)::BIGINT AS n_left_pos,
         sum(pos + neg) OVER whole AS n,
         sum(pos) OVER upward / nullif(sum(pos) OVER whole, 0) AS a,
         sum(neg) OVER upward / nullif(sum(neg) OVER whole, 0) AS b
  FROM counts WINDOW whole AS (PARTITION BY feature), upward AS (PARTITION BY feature ORDER BY x)
),
near_best AS (
  SELECT feature, threshold, 0.5e0 - a * b / (a + b) - (1 - a) * (1 - b) / (2 - a - b) AS gain,
         n_left, n_left_pos
  FROM cuts WHERE n_left >= 20 AND n - n_left >= 20
  QUALIFY gain >= max(gain) OVER (PARTITION BY feature) - 1e-12
)
SELECT * FROM near_best QUALIFY row_number() OVER (PARTITION BY feature ORDER BY threshold) = 1

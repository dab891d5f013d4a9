-- Over samples(label, value): every value's kernel at every grid point.
WITH curves AS (
  SELECT label, min(value) AS lo, max(value) - min(value) AS span,
         stddev_samp(value) * pow(count(*), -0.2e0) AS h
  FROM samples GROUP BY label HAVING span > 0
),
grid AS (
  SELECT label, h, i::INTEGER AS i, lo - span / 2 + i * (2 * span / 999) AS x
  FROM (SELECT *, unnest(range(1000)) AS i FROM curves)
)
SELECT label, i, x, avg(exp(-pow((x - value) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
FROM grid JOIN samples USING (label) GROUP BY ALL

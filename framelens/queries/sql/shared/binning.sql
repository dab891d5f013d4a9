-- Common table expressions over to_bin(feature, k, value, ...).
ranges AS (
  SELECT feature, k, min(value) AS least_value, max(value) AS greatest_value
  FROM to_bin WHERE value IS NOT NULL GROUP BY ALL
),
grids AS (
  SELECT feature, k,
         CASE WHEN least_value < greatest_value THEN 0e0
              WHEN least_value = 0 THEN 0.001e0 ELSE 0.001e0 * abs(least_value) END AS widening,
         least_value - widening AS lo,
         (greatest_value + widening - lo) / k AS width,
         0.001e0 * (greatest_value - least_value) AS lowering
  FROM ranges
),
bins AS (
  SELECT feature, bin::INTEGER AS bin,
         lo + bin * width - if(bin = 0, lowering, 0) AS bin_lo,
         lo + (bin + 1) * width AS bin_hi,
         (bin_lo + bin_hi) / 2 AS bin_mid
  FROM (SELECT *, unnest(range(k)) AS bin FROM grids)
),
binned AS (
  SELECT to_bin.*, len([i FOR i IN range(1, k) IF lo + i * width < value])::INTEGER AS bin
  FROM to_bin JOIN grids USING (feature, k) WHERE value IS NOT NULL
)

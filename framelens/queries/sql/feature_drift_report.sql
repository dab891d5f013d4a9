WITH samples AS (
  SELECT feature, value + 0e0 AS value, false AS is_fed FROM (${frame_values})
  UNION ALL SELECT feature, value + 0e0, true FROM (${fed_values})
),
totals AS (
  SELECT feature, count(value) FILTER (NOT is_fed) AS n_archive,
         count(value) FILTER (is_fed) AS n_feed,
         avg(if(value IS NULL, 100e0, 0)) FILTER (NOT is_fed) AS archive_missing_pct,
         avg(if(value IS NULL, 100e0, 0)) FILTER (is_fed) AS feed_missing_pct,
         avg(value) FILTER (NOT is_fed) AS archive_mean, avg(value) FILTER (is_fed) AS feed_mean
  FROM samples GROUP BY feature
),
gaps AS (
  SELECT feature, abs(count(*) FILTER (NOT is_fed) OVER up_to / nullif(n_archive, 0)
                      - count(*) FILTER (is_fed) OVER up_to / nullif(n_feed, 0)) AS gap
  FROM samples JOIN totals USING (feature) WHERE value IS NOT NULL
  WINDOW up_to AS (PARTITION BY feature ORDER BY value)
)
SELECT *, (SELECT max(gap) FROM gaps WHERE gaps.feature = totals.feature) AS ks_distance FROM totals

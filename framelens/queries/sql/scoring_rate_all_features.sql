WITH to_bin AS (SELECT *, 25 AS k FROM (${frame_values})),
${binning},
rates AS (
  SELECT feature, ${rate_columns}
  FROM binned JOIN bins USING (feature, bin) WHERE label IN (0, 1) GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY feature ORDER BY rate_pct DESC, bin)::INTEGER AS rank
FROM rates

SELECT unnest(['parquet', 'csv']) AS format, feature, count(*) AS n_rows,
       count(*) - count(value) AS n_missing,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean
FROM (${engineer_features}) UNPIVOT INCLUDE NULLS (value FOR feature IN (${derived_columns}))
GROUP BY feature

SELECT column_name, count(*) AS n_rows, (SELECT count(*) FROM (DESCRIBE frames))::INTEGER AS n_cols,
       count(*) - count(value) AS n_missing,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean
FROM (SELECT ${finite_measurements} FROM frames)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name

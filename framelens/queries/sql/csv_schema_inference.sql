WITH ${csv_cells}
SELECT h.file_name, h.column_no, column_name,
       CASE WHEN count(cell) = 0 OR bool_or(NOT is_null AND number IS NULL) THEN 'string'
            WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+')
                          AND try_cast(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
            ELSE 'double' END AS inferred_type,
       n_cols, count(cell) AS n_rows, count(*) FILTER (is_null) AS n_missing
FROM headers AS h
LEFT JOIN cells AS c
  ON c.file_name = h.file_name AND c.column_no = h.column_no AND line_no > 1 AND n_cells = n_cols
GROUP BY h.file_name, h.column_no, column_name, n_cols

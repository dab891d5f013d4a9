${csv_cells},
required AS (SELECT regexp_extract_all('${export_columns}', '\w+') AS names),
files AS (
  SELECT file_name, n_cols, list_min([name FOR name IN names IF name NOT IN present]) AS absent
  FROM (SELECT file_name, n_cols, list(lower(column_name)) AS present,
               (SELECT names FROM required) AS names
        FROM headers GROUP BY file_name, n_cols)
),
required_cells AS (
  SELECT file_name, line_no, lower(column_name) AS name, is_null, number
  FROM cells JOIN headers USING (file_name, column_no)
  WHERE line_no > 1 AND lower(column_name) IN (SELECT unnest(names) FROM required)
),
faults AS (
  SELECT file_name, line_no, min(name) FILTER (NOT is_null AND number IS NULL) AS bad_number,
         min(name) FILTER (name LIKE 'team%' AND coalesce(number, -1) NOT IN (0, 1)) AS bad_label
  FROM required_cells GROUP BY ALL
),
judged AS (
  SELECT file_name, line_no,
         CASE WHEN absent IS NOT NULL THEN 'missing_column'
              WHEN n_cells <> n_cols THEN 'cell_count'
              WHEN bad_number IS NOT NULL THEN 'bad_number'
              WHEN bad_label IS NOT NULL THEN 'bad_label' END AS reason,
         if(reason = 'cell_count', NULL, coalesce(absent, bad_number, bad_label)) AS bad_column,
         line
  FROM split_lines JOIN files USING (file_name) LEFT JOIN faults USING (file_name, line_no)
  WHERE line_no > 1
)

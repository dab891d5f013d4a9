-- Common table expressions: every cell of every line, and every header's columns.
split_lines AS (
  SELECT *, regexp_extract_all(line || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1) AS raw_cells,
         len(raw_cells)::INTEGER AS n_cells
  FROM csv_lines WHERE line_no = 1 OR line <> ''
),
cells AS (
  SELECT file_name, line_no, n_cells, column_no::INTEGER AS column_no,
         if(trim(raw) LIKE '"%"', trim(replace(trim(raw)[2:-2], '""', '"')), trim(raw)) AS cell,
         cell IN ('', 'NA', 'NaN', 'nan') AS is_null,
         CASE WHEN regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END AS number
  FROM (SELECT file_name, line_no, n_cells, unnest(raw_cells) AS raw,
               generate_subscripts(raw_cells, 1) AS column_no
        FROM split_lines)
),
headers AS (
  SELECT file_name, column_no, cell AS column_name, n_cells AS n_cols FROM cells WHERE line_no = 1
)

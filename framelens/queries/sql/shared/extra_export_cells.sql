WITH ${judged_lines},
extras AS (
  SELECT file_name, line_no, lower(column_name) AS column_name, cell, is_null, number
  FROM cells JOIN headers USING (file_name, column_no) JOIN judged USING (file_name, line_no)
  WHERE reason IS NULL AND lower(column_name) NOT IN (SELECT unnest(names) FROM required)
),
types AS (
  SELECT column_name,
         CASE WHEN bool_or(NOT is_null AND number IS NULL) THEN 'string'
              WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+')
                            AND try_cast(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
              ELSE 'double' END AS column_type
  FROM extras GROUP BY column_name
)
SELECT file_name, line_no, column_name, column_type,
       if(column_type = 'bigint', try_cast(cell AS BIGINT), NULL) AS bigint_value,
       if(column_type = 'double', number, NULL) AS double_value,
       if(column_type = 'string' AND NOT is_null, cell, NULL) AS string_value
FROM extras JOIN types USING (column_name)

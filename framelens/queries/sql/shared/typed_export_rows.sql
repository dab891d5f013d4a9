WITH ${judged_lines},
accepted_cells AS (
  SELECT file_name, line_no, name, number
  FROM required_cells JOIN judged USING (file_name, line_no) WHERE reason IS NULL
)
SELECT * REPLACE (team_a_scoring_within_10sec::INTEGER AS team_a_scoring_within_10sec,
                  team_b_scoring_within_10sec::INTEGER AS team_b_scoring_within_10sec)
FROM (PIVOT accepted_cells ON name IN (${export_columns}) USING max(number))

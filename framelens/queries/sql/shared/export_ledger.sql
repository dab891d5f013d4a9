WITH lines AS (
  SELECT DISTINCT file_name FROM csv_lines
  UNION ALL BY NAME SELECT * FROM (${typed_export_rows})
  UNION ALL BY NAME SELECT * FROM (${csv_rejected_lines})
)
SELECT file_name, count(team_a_scoring_within_10sec) AS n_accepted, count(reason) AS n_rejected,
       count(*) FILTER (team_a_scoring_within_10sec = 1) AS n_pos_a,
       count(*) FILTER (team_b_scoring_within_10sec = 1) AS n_pos_b
FROM lines GROUP BY file_name

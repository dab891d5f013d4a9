WITH ${judged_lines}
SELECT * FROM judged WHERE reason IS NOT NULL

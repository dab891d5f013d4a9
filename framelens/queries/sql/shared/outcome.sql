CASE label WHEN 0 THEN 'No Score' WHEN 1 THEN 'Score' END AS outcome

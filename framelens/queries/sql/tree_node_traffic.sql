WITH RECURSIVE inputs AS (SELECT * FROM (${frame_values}) WHERE label IN (0, 1)),
${saved_scoring}
SELECT model, node, count(*) FILTER (label = 0) AS n_neg, count(*) FILTER (label = 1) AS n_pos,
       100e0 * count(label) / nullif((SELECT count(DISTINCT frame_id) FROM filled), 0) AS row_pct,
       avg(100e0 * label) AS pos_pct, any_value(saved.row_pct) AS saved_row_pct,
       any_value(100e0 * saved.n_pos / (saved.n_pos + saved.n_neg)) AS saved_pos_pct
FROM (${weighted_nodes}) AS saved LEFT JOIN visits USING (model, node)
GROUP BY model, node

SELECT model, node, nullif(node // 2, 0) AS parent, floor(log2(node))::INTEGER AS depth,
       nullif(feature, '') AS feature, if(feature = '', NULL, threshold) AS threshold, row_pct,
       a / (a + b) AS pos_share, if(pos_share > 0.5, 'Score', 'No Score') AS outcome
FROM (${weighted_nodes}) WHERE node <= 15

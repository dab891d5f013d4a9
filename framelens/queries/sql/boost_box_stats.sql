WITH samples AS (${team_boosts}),
${boxes}
SELECT feature, label, ${outcome}, n, whisker_lo, q1, median, q3, whisker_hi FROM boxes

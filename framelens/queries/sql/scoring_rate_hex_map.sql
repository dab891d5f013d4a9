WITH points AS (
  SELECT 0 AS grid, ball_pos_x AS x, ball_pos_y AS y, label_a, label_b
  FROM (${clean_frames}) WHERE x IS NOT NULL AND y IS NOT NULL
),
${hexagons}
SELECT hex_u, hex_v, cx, cy, count(*) AS n,
       avg(100e0 * label_a) FILTER (label_a IN (0, 1)) AS rate_a_pct,
       avg(100e0 * label_b) FILTER (label_b IN (0, 1)) AS rate_b_pct
FROM cells GROUP BY ALL

WITH points AS (
  SELECT label_a AS grid, ball_pos_x AS x, ball_pos_y AS y
  FROM (${clean_frames}) WHERE label_a IN (0, 1) AND x IS NOT NULL AND y IS NOT NULL
),
${hexagons}
SELECT grid AS label, hex_u, hex_v, cx, cy, count(*) AS n FROM cells GROUP BY ALL

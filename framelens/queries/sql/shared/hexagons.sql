-- Common table expressions over points(grid, x, y, ...).
ranges AS (
  SELECT grid, min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM points GROUP BY grid
),
widened AS (
  SELECT grid,
         CASE WHEN x0 < x1 THEN 0e0 WHEN x0 = 0 THEN 0.1e0 ELSE 0.1e0 * abs(x0) END AS wx,
         CASE WHEN y0 < y1 THEN 0e0 WHEN y0 = 0 THEN 0.1e0 ELSE 0.1e0 * abs(y0) END AS wy,
         1e-9 * ((x1 + wx) - (x0 - wx)) AS padding,
         x0 - wx - padding AS xmin, (x1 + wx + padding - xmin) / 40 AS sx,
         y0 - wy AS ymin, (y1 + wy - ymin) / 23 AS sy
  FROM ranges
),
cells AS (
  SELECT points.*, (x - xmin) / sx AS u, (y - ymin) / sy AS v,
         (u - round_even(u, 0)) ^ 2 + 3 * (v - round_even(v, 0)) ^ 2
           < (u - floor(u) - 0.5e0) ^ 2 + 3 * (v - floor(v) - 0.5e0) ^ 2 AS first_wins,
         if(first_wins, 2 * round_even(u, 0), 2 * floor(u) + 1)::INTEGER AS hex_u,
         if(first_wins, 2 * round_even(v, 0), 2 * floor(v) + 1)::INTEGER AS hex_v,
         xmin + hex_u / 2 * sx AS cx, ymin + hex_v / 2 * sy AS cy
  FROM points JOIN widened USING (grid)
)

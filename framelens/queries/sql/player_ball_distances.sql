WITH players AS (
  SELECT frame_id, ball_pos_x, ball_pos_y, ball_pos_z, unnest(range(6))::INTEGER AS player,
         unnest([p0_pos_x, p1_pos_x, p2_pos_x, p3_pos_x, p4_pos_x, p5_pos_x]) AS x,
         unnest([p0_pos_y, p1_pos_y, p2_pos_y, p3_pos_y, p4_pos_y, p5_pos_y]) AS y,
         unnest([p0_pos_z, p1_pos_z, p2_pos_z, p3_pos_z, p4_pos_z, p5_pos_z]) AS z
  FROM (${clean_frames})
),
distances AS (
  SELECT frame_id, player, if(player < 3, 'A', 'B') AS team,
         sqrt((ball_pos_x - x) ^ 2 + (ball_pos_y - y) ^ 2 + (ball_pos_z - z) ^ 2) AS distance
  FROM players
)
SELECT *, distance IS NOT NULL AND row_number() OVER closest_first = 1 AS is_nearest
FROM distances
WINDOW closest_first AS (PARTITION BY frame_id, team ORDER BY distance NULLS LAST, player)

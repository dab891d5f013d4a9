WITH samples AS (
  SELECT label_a AS label, ball_speed AS value
  FROM (${frame_features}) WHERE label IN (0, 1) AND value IS NOT NULL
)
SELECT * FROM (${kernel_density})

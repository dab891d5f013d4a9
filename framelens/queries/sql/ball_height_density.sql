WITH heights AS (SELECT label_a AS label, ball_pos_z AS value FROM (${clean_frames})),
samples AS (SELECT * FROM heights WHERE label IN (0, 1) AND value IS NOT NULL)
SELECT *, (SELECT avg(value) FROM heights) AS overall_mean FROM (${kernel_density})

WITH samples AS (${frame_values}),
${boxes}
SELECT * FROM boxes

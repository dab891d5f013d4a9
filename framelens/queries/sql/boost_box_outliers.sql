WITH samples AS (${team_boosts}),
${boxes}
SELECT feature, frame_id, label, value, side FROM sided WHERE side IS NOT NULL

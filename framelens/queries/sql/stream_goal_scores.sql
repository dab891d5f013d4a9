WITH RECURSIVE inputs AS (${fed_values}),
${saved_scoring}
SELECT model, kind, frame_id, match_id, score, prediction FROM scores

WITH RECURSIVE inputs AS (${frame_values}),
${saved_scoring}
SELECT model, frame_id, score, prediction FROM logistic_scores

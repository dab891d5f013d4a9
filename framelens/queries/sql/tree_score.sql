WITH RECURSIVE inputs AS (${frame_values}),
${saved_scoring}
SELECT model, frame_id, leaf, score, prediction FROM tree_scores

WITH RECURSIVE inputs AS (SELECT * FROM (${frame_values}) WHERE label IN (0, 1)),
${saved_scoring}
SELECT model, kind, ${confusion_cells}, avg((label = prediction)::DOUBLE) AS accuracy,
       ${rank_sum_auc} AS auc
FROM (SELECT *, ${mid_rank} FROM scores WINDOW by_score AS (PARTITION BY model ORDER BY score))
GROUP BY model, kind

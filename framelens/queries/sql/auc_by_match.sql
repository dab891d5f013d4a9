SELECT model, match_id, sum(label)::BIGINT AS n_pos, sum(1 - label)::BIGINT AS n_neg,
       avg((label = prediction)::DOUBLE) AS accuracy, ${rank_sum_auc} AS auc
FROM (SELECT *, ${mid_rank} FROM (${usable_scores}) WHERE match_id IS NOT NULL
      WINDOW by_score AS (PARTITION BY model, match_id ORDER BY score))
GROUP BY model, match_id

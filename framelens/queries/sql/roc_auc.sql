SELECT model, sum(label)::BIGINT AS n_pos, sum(1 - label)::BIGINT AS n_neg, ${rank_sum_auc} AS auc
FROM (SELECT *, ${mid_rank} FROM (${usable_scores})
      WINDOW by_score AS (PARTITION BY model ORDER BY score))
GROUP BY model

WITH scores AS (${usable_scores}),
models AS (
  SELECT model, count(*) FILTER (fold = 0) AS n_test, count(*) FILTER (fold BETWEEN 1 AND 5) AS n_cv
  FROM scores GROUP BY model
),
tests AS (
  SELECT model, avg((label = prediction)::DOUBLE) AS test_accuracy, ${rank_sum_auc} AS test_auc
  FROM (SELECT *, ${mid_rank} FROM scores WHERE fold = 0
        WINDOW by_score AS (PARTITION BY model ORDER BY score))
  GROUP BY model
)
SELECT model, n_test, test_accuracy, test_auc, n_cv, mean_accuracy AS cv_mean_accuracy,
       std_accuracy AS cv_std_accuracy, 1 - mean_accuracy AS cv_mean_error,
       row_number() OVER (ORDER BY test_auc DESC NULLS LAST, model)::INTEGER AS rank
FROM models LEFT JOIN tests USING (model) LEFT JOIN (${cv_summary}) USING (model)

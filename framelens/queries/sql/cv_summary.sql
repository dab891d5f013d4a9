SELECT model, count(*)::INTEGER AS n_folds, avg(accuracy) AS mean_accuracy,
       stddev_pop(accuracy) AS std_accuracy
FROM (${fold_accuracies}) GROUP BY model

SELECT model, fold, n, 1 - accuracy AS error, 1 - mean_accuracy AS mean_error,
       std_accuracy AS std_error
FROM (${fold_accuracies}) JOIN (${cv_summary}) USING (model)

SELECT model, fold, count(*) AS n, avg((label = prediction)::DOUBLE) AS accuracy
FROM (${usable_scores}) WHERE fold BETWEEN 1 AND 5 GROUP BY ALL

SELECT model, count(correct) AS n, count(*) - count(correct) AS n_skipped,
       count(*) FILTER (correct) AS n_correct, avg(correct::DOUBLE) AS accuracy
FROM (SELECT model,
             if(label IN (0, 1) AND isfinite(score), label = (score > 0.5)::INTEGER, NULL) AS correct
      FROM score_log)
GROUP BY model

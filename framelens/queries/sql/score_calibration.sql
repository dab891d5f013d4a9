SELECT model, len([i FOR i IN range(1, 10) IF i * 0.1e0 < score])::INTEGER AS bin,
       count(*) AS n, sum(label)::BIGINT AS n_pos, avg(score) AS mean_score, avg(label) AS pos_rate
FROM (${usable_scores}) GROUP BY ALL

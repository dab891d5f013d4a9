SELECT *, (score > 0.5)::INTEGER AS prediction
FROM score_log WHERE label IN (0, 1) AND isfinite(score)

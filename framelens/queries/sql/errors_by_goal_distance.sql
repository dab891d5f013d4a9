SELECT model, dist_a_bin AS bin, ${confusion_cells},
       avg((label <> prediction)::DOUBLE) AS error, avg(score) AS mean_score
FROM (${usable_scores}) JOIN (${equal_width_bins}) USING (frame_id)
WHERE dist_a_bin IS NOT NULL GROUP BY model, dist_a_bin

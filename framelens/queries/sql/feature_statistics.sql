WITH samples AS (${frame_values}),
medians AS (SELECT feature, median(value) AS median FROM samples GROUP BY feature),
filled AS (SELECT *, coalesce(value, median) AS x FROM samples JOIN medians USING (feature))
SELECT feature, feature_no, count(*) - count(value) AS n_missing, median, avg(x) AS mean,
       if(min(x) = max(x), 1e0, stddev_pop(x)) AS scale
FROM filled GROUP BY feature, feature_no, median

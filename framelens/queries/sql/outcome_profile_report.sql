SELECT 'class_distribution' AS result, count(*) AS n_rows,
       coalesce(sum(n), 0)::DOUBLE AS total FROM (${class_distribution})
UNION ALL
SELECT 'ball_position_hexbin' AS result, count(*) AS n_rows,
       coalesce(sum(n), 0)::DOUBLE AS total FROM (${ball_position_hexbin})
UNION ALL
SELECT 'ball_speed_density' AS result, count(*) AS n_rows,
       coalesce(sum(density), 0)::DOUBLE AS total FROM (${ball_speed_density})
UNION ALL
SELECT 'scoring_rate_by_goal_distance' AS result, count(*) AS n_rows,
       coalesce(sum(rate_pct), 0)::DOUBLE AS total FROM (${scoring_rate_by_goal_distance})
UNION ALL
SELECT 'scoring_rate_by_time' AS result, count(*) AS n_rows,
       coalesce(sum(rate_pct), 0)::DOUBLE AS total FROM (${scoring_rate_by_time})
UNION ALL
SELECT 'boost_box_stats' AS result, count(*) AS n_rows,
       coalesce(sum(median), 0)::DOUBLE AS total FROM (${boost_box_stats})
UNION ALL
SELECT 'boost_box_outliers' AS result, count(*) AS n_rows,
       coalesce(sum(value), 0)::DOUBLE AS total FROM (${boost_box_outliers})
UNION ALL
SELECT 'ball_height_density' AS result, count(*) AS n_rows,
       coalesce(sum(density), 0)::DOUBLE AS total FROM (${ball_height_density})

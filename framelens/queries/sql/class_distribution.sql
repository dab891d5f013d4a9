SELECT target, label, ${outcome}, count(*) AS n,
       100e0 * count(*) / (SELECT count(*) FROM frames) AS pct
FROM (SELECT unnest(['A', 'B']) AS target, unnest([label_a, label_b]) AS label
      FROM (${clean_frames}))
WHERE label IS NOT NULL GROUP BY target, label

WITH classes AS (
  SELECT count(*) AS total, count(*) FILTER (label_a = 1) AS pos, total - pos AS neg,
         total - (total + 4) // 5 AS train,
         train * pos // total + (train * pos % total > train * neg % total)::INTEGER AS train_pos
  FROM (${clean_frames}) WHERE label_a IN (0, 1)
)
SELECT split, n_rows, n_rows - n_pos AS n_neg, n_pos, 100e0 * n_pos / n_rows AS pos_pct
FROM (SELECT unnest(['train', 'test']) AS split, unnest([train, total - train]) AS n_rows,
             unnest([train_pos, pos - train_pos]) AS n_pos
      FROM classes)

SELECT frame_id, label_a AS label,
       count(*) OVER () / (count(DISTINCT label_a) OVER () * count(*) OVER (PARTITION BY label_a))
         AS weight
FROM (${clean_frames}) WHERE label_a IN (0, 1)

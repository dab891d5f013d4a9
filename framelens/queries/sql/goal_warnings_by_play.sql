WITH RECURSIVE inputs AS (SELECT * FROM (${frame_values}) WHERE label IN (0, 1)),
${saved_scoring},
plays AS (
  SELECT model, max(label) AS has_goal, max(prediction) AS has_alarm,
         max(label * prediction) AS is_foreseen,
         max(event_time) FILTER (label = 1 AND prediction = 1 AND isfinite(event_time)) AS lead
  FROM scores JOIN frames USING (frame_id)
  WHERE play_id IS NOT NULL GROUP BY model, play_id
)
SELECT model, count(*) AS n_plays, sum(has_goal)::BIGINT AS n_goals,
       sum(is_foreseen)::BIGINT AS n_foreseen, avg(lead) AS mean_lead_seconds,
       sum(has_alarm * (1 - has_goal))::BIGINT AS n_false_alarms
FROM plays GROUP BY model

SELECT target, label, count(*) AS n,
       100e0 * count(*) / (SELECT count(DISTINCT frame_id) FROM outcome_feed) AS pct
FROM (SELECT unnest(['A', 'B']) AS target,
             unnest([team_a_scoring_within_10sec, team_b_scoring_within_10sec]) AS label
      FROM (${current_verdicts}))
WHERE label IS NOT NULL GROUP BY target, label

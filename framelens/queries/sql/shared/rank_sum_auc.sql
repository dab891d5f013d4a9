-- The Mann-Whitney statistic, from each row's mid-rank among the scores of its group.
(sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2)
  / nullif(sum(label) * sum(1 - label), 0)

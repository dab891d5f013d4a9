bin, bin_mid, count(*) AS n, count(*) FILTER (label = 1) AS n_pos,
100e0 * count(*) FILTER (label = 1) / count(*) AS rate_pct

WITH ${chart_binning}
SELECT feature, bin, bin_lo, bin_hi, bin_mid, count(value) AS n
FROM bins LEFT JOIN binned USING (feature, bin) GROUP BY ALL

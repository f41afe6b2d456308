-- uses: method_comparison_series
SELECT variable, count(gap) AS n, avg(gap) AS mean, stddev_samp(gap) AS std, min(gap) AS min,
    quantile_cont(gap, 0.25) AS q25, quantile_cont(gap, 0.5) AS q50,
    quantile_cont(gap, 0.75) AS q75, max(gap) AS max
FROM method_comparison_series UNPIVOT INCLUDE NULLS (gap FOR variable IN (diff, diff_a_less_b))
GROUP BY variable

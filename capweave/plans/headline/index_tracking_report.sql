-- uses: index_approximations
SELECT method[-1] AS method, count(*) AS n_dates, min(date) AS first_date, max(date) AS last_date,
    min(n_constituents) AS min_constituents, max(n_constituents) AS max_constituents,
    avg(ret) AS mean_return, avg(sprtrn) AS benchmark_mean,
    abs(mean_return - benchmark_mean) AS mean_gap, nullif(corr(ret, sprtrn), 'NaN') AS correlation,
    coalesce(correlation >= IF(method[-1] = 'a', 0.992116, 0.9987), false) AS correlation_ok,
    coalesce(mean_gap < IF(method[-1] = 'a', 0.0012, 0.00025), false) AS mean_ok
FROM index_approximations UNPIVOT INCLUDE NULLS (ret FOR method IN (ret_approx_a, ret_approx_b))
GROUP BY method

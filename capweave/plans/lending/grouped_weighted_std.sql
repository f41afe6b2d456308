WITH centred AS (
    SELECT cusip, rate, start_leg_amount AS w,
        sum(w * rate) OVER collateral / nullif(sum(w) OVER collateral, 0) AS mean
    FROM repo_trades WHERE cusip IS NOT NULL AND rate IS NOT NULL AND start_leg_amount >= 0
    WINDOW collateral AS (PARTITION BY cusip)
)
SELECT cusip, count(*) AS n_used, max(mean) AS weighted_mean,
    sqrt(sum(w * (rate - mean) ^ 2) / nullif(sum(w) * (n_used - 1) / n_used, 0)) AS std_sample,
    sqrt(sum(w * (rate - mean) ^ 2) / nullif(sum(w), 0)) AS std_population
FROM centred GROUP BY cusip

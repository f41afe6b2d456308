WITH used AS (
    SELECT cusip, rate, start_leg_amount AS amount,
        sum(amount * rate) OVER collateral / sum(amount) OVER collateral AS mean
    FROM repo_trades
    WHERE rate IS NOT NULL AND start_leg_amount > 0
    WINDOW collateral AS (PARTITION BY cusip)
), shapes AS (
    SELECT cusip, count(*) AS n_used, min(mean) AS mean,
        CASE WHEN count(DISTINCT rate) > 1
            THEN sqrt(sum(amount * (rate - mean) ** 2) / sum(amount))
        END AS deviation,
        sum(amount * (rate - mean) ** 3) / sum(amount) / deviation ** 3 AS skewness
    FROM used
    GROUP BY cusip
)
SELECT cusip, coalesce(n_used, 0) AS n_used, mean, deviation, skewness
FROM (SELECT DISTINCT cusip FROM repo_trades WHERE cusip IS NOT NULL)
LEFT JOIN shapes USING (cusip)

-- uses: value_weighted_index
WITH pairs AS (
    SELECT permno, ret, vwretd FROM security_panel JOIN value_weighted_index USING (date)
    WHERE ret + vwretd IS NOT NULL
), lines AS (
    SELECT permno, regr_intercept(ret, vwretd) AS alpha, regr_slope(ret, vwretd) AS beta,
        avg(ret) AS mean
    FROM pairs GROUP BY permno HAVING count(*) >= 3 AND count(DISTINCT vwretd) > 1
)
SELECT permno, count(*) AS n_obs, alpha, beta,
    sqrt(sum((ret - alpha - beta * vwretd) ^ 2) / (n_obs - 2)) AS residual_std,
    CASE WHEN count(DISTINCT ret) > 1
        THEN 1 - sum((ret - alpha - beta * vwretd) ^ 2) / sum((ret - mean) ^ 2) END AS r_squared
FROM pairs JOIN lines USING (permno) GROUP BY permno, alpha, beta

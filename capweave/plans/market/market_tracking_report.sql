-- uses: market_returns
WITH twins AS (
    SELECT o.series, o.ret AS a, m.ret AS b,
        abs(o.totcnt - o.totcnt_manual) / o.totcnt_manual AS count_gap,
        CASE WHEN a + b IS NOT NULL
            THEN abs(product(1 + a) OVER so_far - product(1 + b) OVER so_far) END AS drift
    FROM market_returns AS o
    JOIN market_returns AS m ON m.date = o.date AND m.series = o.series || '_manual'
    WINDOW so_far AS (PARTITION BY o.series ORDER BY o.date)
), scores AS (
    SELECT series, count(*) AS n_dates,
        avg(abs(a - b)) AS mean_abs_gap, max(abs(a - b)) AS max_abs_gap,
        count(*) FILTER (a * b > 0) / count(*) AS same_sign_share,
        max(drift) / (21155 / 365.25e0) AS drift_per_year,
        nullif(corr(a, b), 'NaN') AS correlation, max(count_gap) AS max_count_gap
    FROM twins GROUP BY series
)
SELECT *,
    len(list_filter([
        same_sign_share > 0.95, max_count_gap < 0.3, correlation > 0.996,
        drift_per_year < IF(series LIKE 'vw%', 0.07, 0.25),
        CASE series WHEN 'vwretd' THEN mean_abs_gap < 0.003 WHEN 'ewretd' THEN mean_abs_gap < 0.02
                    WHEN 'vwretx' THEN max_abs_gap < 0.02 ELSE max_abs_gap < 0.03 END
    ], lambda met: met))::INT AS limits_met,
    limits_met = 5 AS passed
FROM scores

-- uses: headline_returns
WITH based AS (
    SELECT name, date, spindx, IF(date = min(date) OVER (), 0, ret) AS ret FROM headline_returns
), grown AS (
    SELECT IF(own.name = 'sprtrn', 'official', own.name[-1]) AS series, date, own.spindx,
        IF(own.ret IS NULL, NULL, product(1 + own.ret) OVER history) AS growth,
        (1 + own.ret) / nullif(1 + official.ret, 0) AS relative,
        IF(relative IS NULL, NULL, product(relative) OVER history - 1) AS drift
    FROM based AS own JOIN based AS official USING (date)
    WHERE official.name = 'sprtrn'
    WINDOW history AS (PARTITION BY own.name ORDER BY date)
)
SELECT series, arg_max(growth, date) AS final_growth, max(growth) AS peak_growth,
    peak_growth / nullif((max(date) - min(date)) / 365.25e0, 0) AS peak_growth_per_year,
    nullif(corr(growth, spindx), 'NaN') AS level_correlation,
    arg_max(drift, date) AS final_drift, max(abs(drift)) AS max_abs_drift
FROM grown GROUP BY series

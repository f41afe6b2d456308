-- uses: all_share_types
WITH panels AS (
    SELECT * FROM (SELECT *, unnest(['common', 'standard', 'all']) AS universe FROM all_share_types)
    WHERE date BETWEEN DATE '1964-12-29' AND DATE '2022-12-31'
        AND CASE universe WHEN 'common' THEN shrcd IN (10, 11)
                          WHEN 'standard' THEN shrcd IN (10, 11, 20, 21, 40, 41, 70, 71, 73)
                          ELSE shrcd IS NOT NULL END
), monthly AS (
    SELECT universe, permno, last_day(date) AS month_end, arg_max(shrout * altprc, date) AS weight
    FROM panels WHERE shrout * altprc IS NOT NULL GROUP BY ALL
), indices AS (
    SELECT p.universe, date, count(*) AS totcnt, avg(ret) AS ewretd,
        sum(weight * ret) / nullif(sum(weight) FILTER (ret IS NOT NULL), 0) AS vwretd
    FROM panels AS p
    LEFT JOIN monthly AS m ON m.universe = p.universe AND m.permno = p.permno
        AND m.month_end = date_trunc('month', date)::DATE - 1
    GROUP BY p.universe, date
    QUALIFY date > min(date) OVER (PARTITION BY p.universe)
)
SELECT i.*, i.vwretd - msix.vwretd AS vw_gap FROM indices AS i LEFT JOIN msix ON caldt = date

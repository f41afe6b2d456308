-- uses: weighted_panel
WITH deciles AS (
    SELECT permno, year(date) + 1 AS for_year,
        1 + 10 * (row_number() OVER (PARTITION BY date ORDER BY abs(prc) * shrout, permno) - 1)
            // count(*) OVER (PARTITION BY date) AS decile
    FROM weighted_panel
    WHERE abs(prc) * shrout > 0
        AND date IN (
            SELECT max(date) FROM weighted_panel WHERE month(date) = 12 GROUP BY year(date)
        )
)
SELECT decile::INT AS decile, date, count(*) AS n_securities, avg(ret) AS ewretd,
    sum(weight * ret) / nullif(sum(weight) FILTER (ret IS NOT NULL), 0) AS vwretd
FROM weighted_panel AS p JOIN deciles AS d ON d.permno = p.permno AND for_year = year(date)
GROUP BY ALL

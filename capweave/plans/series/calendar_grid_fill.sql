WITH months AS (
    SELECT generate_series(date_trunc('month', min(date)), max(date), INTERVAL 1 MONTH) AS starts
    FROM msf
), grid AS (
    SELECT permno, last_day(unnest((SELECT starts FROM months))) AS month_end
    FROM (SELECT DISTINCT permno FROM msf)
)
SELECT grid.permno, month_end, count(date) > 0 AS observed,
    arg_max(ret, date) FILTER (ret IS NOT NULL) AS ret
FROM grid LEFT JOIN msf ON msf.permno = grid.permno AND last_day(date) = month_end
GROUP BY grid.permno, month_end

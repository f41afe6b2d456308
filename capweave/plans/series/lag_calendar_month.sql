WITH moved AS (
    SELECT permno, last_day(last_day(date) + 1) AS month_end, arg_max(prc, date) AS l1_prc
    FROM msf WHERE prc IS NOT NULL GROUP BY ALL
), observed AS (
    SELECT permno, date, prc, last_day(date) AS month_end FROM msf
)
SELECT permno, date, prc, l1_prc, false AS added
FROM observed LEFT JOIN moved USING (permno, month_end)
WHERE coalesce(prc, l1_prc) IS NOT NULL
UNION ALL
SELECT permno, month_end, NULL, l1_prc, true
FROM moved ANTI JOIN observed USING (permno, month_end)
WHERE month_end <= (SELECT max(month_end) FROM observed)

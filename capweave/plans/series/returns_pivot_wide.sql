WITH monthly AS (
    SELECT permno, year(date)::INT AS year, strftime(date, 'm%m') AS month,
        arg_max(ret, date) FILTER (ret IS NOT NULL) AS ret
    FROM msf GROUP BY ALL
)
SELECT * FROM monthly PIVOT (max(ret) FOR month IN (
    'm01', 'm02', 'm03', 'm04', 'm05', 'm06', 'm07', 'm08', 'm09', 'm10', 'm11', 'm12'
))

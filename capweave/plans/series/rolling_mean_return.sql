SELECT permno, date, count(ret) OVER recent AS n_values,
    IF(n_values = 12, avg(ret) OVER recent, NULL) AS mean_full,
    IF(n_values >= 6, avg(ret) OVER recent, NULL) AS mean_min6
FROM msf WINDOW recent AS (PARTITION BY permno ORDER BY date ROWS 11 PRECEDING)

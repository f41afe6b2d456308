SELECT permno, date, IF(ret IS NULL, NULL, product(1 + ret) OVER history) AS growth,
    IF(retx IS NULL, NULL, product(1 + retx) OVER history) AS growth_ex_dividends
FROM msf WINDOW history AS (PARTITION BY permno ORDER BY date)

SELECT permno, date, prc, ret,
    lag(prc) OVER history AS l1_prc, lag(ret) OVER history AS l1_ret,
    lag(prc, 12) OVER history AS l12_prc, lag(ret, 12) OVER history AS l12_ret,
    lead(ret) OVER history AS lead1_ret
FROM msf WINDOW history AS (PARTITION BY permno ORDER BY date)

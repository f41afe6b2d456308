SELECT permno, date, permco, ret,
    sum(ret * vol) OVER issuer / nullif(sum(vol) FILTER (ret IS NOT NULL) OVER issuer, 0)
        AS issuer_mean_ret
FROM msf WINDOW issuer AS (PARTITION BY permco)

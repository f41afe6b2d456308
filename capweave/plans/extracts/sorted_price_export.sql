SELECT row_number() OVER (ORDER BY cusip NULLS LAST, date, permno) AS place,
    cusip, date, permno, prc, ret
FROM msf

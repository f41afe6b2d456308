SELECT 'first' AS side, row_number() OVER (ORDER BY date, permno)::INT AS place,
    date, permno, prc, ret
FROM msf QUALIFY place <= 10
UNION ALL
SELECT 'latest', row_number() OVER (ORDER BY date DESC, permno DESC)::INT AS place,
    date, permno, prc, ret
FROM msf QUALIFY place <= 10

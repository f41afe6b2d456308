WITH places AS (
    SELECT cusip, unnest(range(1, 9)) AS place
    FROM (SELECT DISTINCT cusip FROM msf WHERE regexp_full_match(cusip, '[0-9A-Z*@#]{8}'))
), numbers AS (
    SELECT cusip,
        (instr('0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ*@#', cusip[place]) - 1) * (2 - place % 2) AS n
    FROM places
), codes AS (
    SELECT cusip, cusip || (1000 - sum(n // 10 + n % 10)) % 10 AS cusip9 FROM numbers GROUP BY cusip
)
SELECT permno, date, cusip, cusip9 FROM msf LEFT JOIN codes USING (cusip)

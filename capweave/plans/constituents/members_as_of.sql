-- uses: membership_extract
SELECT *, rank() OVER (PARTITION BY as_of, indno ORDER BY mbrstartdt, mbrenddt) AS sort_rank
FROM (SELECT unnest([DATE '2019-03-01', DATE '2019-04-01']) AS as_of, * FROM membership_extract)
WHERE as_of BETWEEN mbrstartdt AND mbrenddt

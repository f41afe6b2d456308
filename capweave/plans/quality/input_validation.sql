-- uses: membership_extract
WITH prices AS (
    SELECT *, count(*) OVER (PARTITION BY permno, last_day(date)) AS in_month, (
        SELECT count(*) FROM msenames AS n
        WHERE n.permno = msf.permno AND date BETWEEN namedt AND nameendt
    ) AS n_names
    FROM msf
)
SELECT 'repeated_month' AS check_name, count(*) AS n_checked,
    count(*) FILTER (in_month > 1) AS n_failed
FROM prices
UNION ALL
SELECT 'no_name', count(*), count(*) FILTER (n_names = 0) FROM prices
UNION ALL
SELECT 'several_names', count(*), count(*) FILTER (n_names > 1) FROM prices
UNION ALL
SELECT 'no_market_cap', count(*), count(*) - count(prc * shrout * cfacshr * nullif(cfacpr, 0))
FROM prices
UNION ALL
SELECT 'lost_delisting', count(*), count(*) FILTER (NOT EXISTS (
    SELECT 1 FROM msf WHERE msf.permno = d.permno AND last_day(date) = last_day(dlstdt)
))
FROM msedelist AS d WHERE dlstcd >= 200
UNION ALL
SELECT 'unusable_spell', count(*), count(*) - count(*) FILTER (mbrstartdt <= mbrenddt)
FROM membership_extract
UNION ALL
SELECT 'unknown_member', count(*), count(*) FILTER (permno NOT IN (SELECT permno FROM msf))
FROM membership_extract
UNION ALL
SELECT 'no_benchmark', count(*), count(*) FILTER (date NOT IN (SELECT caldt FROM msix))
FROM (SELECT DISTINCT date FROM msf)

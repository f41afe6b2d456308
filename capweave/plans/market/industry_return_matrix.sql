-- uses: security_panel
WITH cells AS (
    SELECT siccd, date, avg(ret) AS ret FROM security_panel WHERE siccd IS NOT NULL GROUP BY ALL
), codes AS (
    SELECT DISTINCT siccd FROM cells
), measured AS (
    SELECT a.siccd AS siccd_a, b.siccd AS siccd_b, count(*) AS n_pairs,
        CASE WHEN stddev_samp(a.ret) >= 1e-7 AND stddev_samp(b.ret) >= 1e-7
            THEN corr(a.ret, b.ret)
        END AS correlation
    FROM cells AS a JOIN cells AS b USING (date)
    WHERE a.ret IS NOT NULL AND b.ret IS NOT NULL
    GROUP BY 1, 2
)
SELECT siccd_a, siccd_b, coalesce(n_pairs, 0) AS n_pairs, correlation
FROM (SELECT a.siccd AS siccd_a, b.siccd AS siccd_b FROM codes AS a, codes AS b)
LEFT JOIN measured USING (siccd_a, siccd_b)

WITH pairs AS (
    SELECT permno, count(*) AS n_pairs,
        IF(count(DISTINCT ret) > 1 AND count(DISTINCT vwretd) > 1, corr(ret, vwretd), NULL)
            AS correlation
    FROM msf JOIN msix ON caldt = date WHERE ret + vwretd IS NOT NULL GROUP BY permno
)
SELECT permno, coalesce(n_pairs, 0) AS n_pairs, correlation
FROM (SELECT DISTINCT permno FROM msf) LEFT JOIN pairs USING (permno)

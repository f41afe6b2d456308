-- uses: security_panel, delisting_return_variants
WITH treated AS (
    SELECT treatment[5:] AS treatment, date, count(ret) AS n_returns, avg(ret) AS ewretd
    FROM (SELECT * FROM delisting_return_variants SEMI JOIN security_panel USING (permno, date))
    UNPIVOT INCLUDE NULLS (
        ret FOR treatment IN (ret_none, ret_performance, ret_imputed, ret_additive)
    )
    GROUP BY ALL
)
SELECT *, CASE WHEN ewretd IS NOT NULL
    THEN product(1 + ewretd) OVER (PARTITION BY treatment ORDER BY date) END AS growth
FROM treated

-- uses: membership_extract
WITH members AS (
    SELECT DISTINCT indno, date AS caldt, p.permno,
        abs(prc) * shrout * 1000 * coalesce(iwf, 1) AS cap
    FROM msf AS p
    JOIN membership_extract AS m ON m.permno = p.permno AND date BETWEEN mbrstartdt AND mbrenddt
    LEFT JOIN float_factors AS f ON f.permno = p.permno
)
SELECT indno, caldt, count(permno) AS n_constituents, coalesce(sum(cap), 0) AS float_cap, divisor,
    float_cap / nullif(divisor, 0) AS index_level
FROM divisors LEFT JOIN members USING (indno, caldt)
GROUP BY indno, caldt, divisor

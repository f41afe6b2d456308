-- uses: membership_extract, divisor_index_level
WITH periods AS (
    SELECT *, lead(caldt) OVER (PARTITION BY indno ORDER BY caldt) AS next_date
    FROM divisor_index_level
    QUALIFY next_date IS NOT NULL
), valued AS (
    SELECT permno, date, shrout * 1000 * coalesce(iwf, 1) AS shares, abs(prc) * shares AS cap
    FROM msf LEFT JOIN float_factors USING (permno)
), members AS (
    SELECT DISTINCT indno, v.*
    FROM valued AS v
    JOIN membership_extract AS m ON m.permno = v.permno AND date BETWEEN mbrstartdt AND mbrenddt
), opening AS (
    SELECT m.*, caldt, next_date FROM periods AS p
    JOIN members AS m ON m.indno = p.indno AND date = caldt
), closing AS (
    SELECT m.*, caldt FROM periods AS p JOIN members AS m ON m.indno = p.indno AND date = next_date
), announced AS (
    SELECT DISTINCT indno, caldt, permno, action_id, exdt, lower(trim(kind, ' ')) AS action, ratio,
        amount, opening.shares
    FROM opening JOIN closing USING (indno, caldt, permno) JOIN corporate_actions USING (permno)
    WHERE caldt < exdt AND exdt <= next_date AND (
        action = 'split' AND ratio > 0 OR action IN ('special_dividend', 'spinoff') AND amount > 0
    )
), changes AS (
    SELECT indno, caldt, c.permno, 'addition' AS action, coalesce(v.cap, c.cap) AS cap_change
    FROM (SELECT * FROM closing ANTI JOIN opening USING (indno, caldt, permno)) AS c
    LEFT JOIN valued AS v ON v.permno = c.permno AND v.date = caldt
    UNION ALL
    SELECT indno, caldt, permno, 'removal', -cap
    FROM opening ANTI JOIN closing USING (indno, caldt, permno)
    UNION ALL
    SELECT indno, caldt, permno, action, CASE WHEN action <> 'split' THEN -amount * shares * (
        SELECT coalesce(product(s.ratio), 1) FROM announced AS s
        WHERE s.indno = a.indno AND s.caldt = a.caldt AND s.permno = a.permno
            AND s.action = 'split' AND s.exdt <= a.exdt
    ) END
    FROM announced AS a
), entries AS (
    SELECT indno, caldt, permno, action, coalesce(sum(cap_change), 0) AS cap_change
    FROM changes
    GROUP BY ALL
)
SELECT indno, caldt, permno, action, cap_change,
    nullif(divisor, 0) * (1 + (sum(cap_change) OVER so_far - cap_change) / nullif(float_cap, 0))
        AS divisor_before,
    nullif(divisor, 0) * (1 + sum(cap_change) OVER so_far / nullif(float_cap, 0)) AS divisor_after
FROM entries JOIN periods USING (indno, caldt)
WINDOW so_far AS (PARTITION BY indno, caldt ORDER BY action, permno)

WITH texts AS (
    SELECT mbrstartdt AS text FROM membership UNION SELECT mbrenddt FROM membership
), readable AS (
    SELECT text, try_strptime(trim(text, ' '), ['%Y-%m-%d', '%Y/%m/%d'])::DATE AS day
    FROM texts
    WHERE regexp_full_match(text, ' *(\d{4}-\d\d?-\d\d?|\d{4}/\d\d?/\d\d?) *')
)
SELECT permno, indno, s.day AS mbrstartdt, e.day AS mbrenddt, mbrflg, indfam
FROM membership AS m
LEFT JOIN readable AS s ON s.text = m.mbrstartdt
LEFT JOIN readable AS e ON e.text = m.mbrenddt

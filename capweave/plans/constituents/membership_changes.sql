-- uses: membership_extract
-- A stay starts on a day whose eve no spell covers, and ends on one whose morrow none does.
WITH spells AS (
    SELECT * FROM membership_extract WHERE mbrstartdt <= mbrenddt
), starts AS (
    SELECT DISTINCT indno, permno, mbrstartdt AS added_on FROM spells AS s
    ANTI JOIN spells AS o ON (o.indno, o.permno) = (s.indno, s.permno)
        AND s.mbrstartdt - 1 BETWEEN o.mbrstartdt AND o.mbrenddt
), stops AS (
    SELECT DISTINCT indno, permno, mbrenddt FROM spells AS s
    ANTI JOIN spells AS o ON (o.indno, o.permno) = (s.indno, s.permno)
        AND s.mbrenddt + 1 BETWEEN o.mbrstartdt AND o.mbrenddt
), stays AS (
    SELECT indno, permno, added_on, min(mbrenddt) AS last_day
    FROM starts JOIN stops USING (indno, permno) WHERE mbrenddt >= added_on GROUP BY ALL
)
SELECT *, (row_number() OVER history)::INT AS stay_number,
    (added_on - lag(last_day) OVER history - 1)::INT AS days_out
FROM stays WINDOW history AS (PARTITION BY indno, permno ORDER BY added_on)

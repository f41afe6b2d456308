-- Both indices are rebuilt in full from each side's prices.
WITH delivered AS (
    SELECT *, false AS withdrawn FROM msf UNION ALL BY NAME SELECT * FROM msf_updates
), prices AS (
    SELECT * FROM delivered, (VALUES ('old'), ('new')) AS sides (side)
    WHERE side = 'new' OR issued_at IS NULL OR issued_at < DATE '2023-01-01'
    QUALIFY row_number() OVER (
        PARTITION BY side, permno, date ORDER BY issued_at DESC NULLS LAST, update_id DESC
    ) = 1
), named AS (
    SELECT p.*, n.shrcd
    FROM prices AS p
    JOIN msenames AS n ON n.permno = p.permno AND p.date BETWEEN n.namedt AND n.nameendt
    WHERE NOT withdrawn
    QUALIFY row_number() OVER (PARTITION BY side, p.permno, p.date ORDER BY n.namedt DESC) = 1
), panel AS (
    SELECT side, named.permno, date, shrout * 1000 * altprc AS cap,
        coalesce(ret, dlret, CASE
            WHEN dlstcd IN (500, 520, 580, 584) OR dlstcd BETWEEN 551 AND 574 THEN -3e-1
            WHEN dlstcd >= 200 THEN -1e0 END) AS ret
    FROM named
    LEFT JOIN msedelist AS d ON d.permno = named.permno AND last_day(dlstdt) = last_day(date)
    WHERE shrcd IN (10, 11, 20, 21, 40, 41, 70, 71, 73)
), monthly AS (
    SELECT side, permno, last_day(date) AS month_end, arg_max(cap, date) AS weight
    FROM panel WHERE cap IS NOT NULL GROUP BY ALL
), indices AS (
    SELECT p.side, date, avg(ret) AS ewretd, count(*) AS totcnt,
        sum(weight * ret) / nullif(sum(weight) FILTER (ret IS NOT NULL), 0) AS vwretd
    FROM panel AS p
    LEFT JOIN monthly AS m ON m.side = p.side AND m.permno = p.permno
        AND m.month_end = date_trunc('month', p.date)::DATE - 1
    GROUP BY p.side, date
), affected AS (
    SELECT unnest([last_day(date), last_day(last_day(date) + 1)])
    FROM msf_updates WHERE issued_at >= DATE '2023-01-01'
)
SELECT date,
    a.vwretd AS old_vwretd, b.vwretd AS new_vwretd, b.vwretd - a.vwretd AS vwretd_change,
    a.ewretd AS old_ewretd, b.ewretd AS new_ewretd, b.ewretd - a.ewretd AS ewretd_change,
    a.totcnt AS old_totcnt, b.totcnt AS new_totcnt, b.totcnt - a.totcnt AS totcnt_change
FROM (SELECT * FROM indices WHERE side = 'old') AS a
FULL JOIN (SELECT * FROM indices WHERE side = 'new') AS b USING (date)
WHERE last_day(date) IN (SELECT * FROM affected)

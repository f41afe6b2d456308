-- Panel rows for every date and share type. The latest covering name row decides.
WITH named AS (
    SELECT p.*, n.shrcd, n.exchcd, n.comnam, n.shrcls, n.naics, n.siccd
    FROM msf AS p
    JOIN msenames AS n ON n.permno = p.permno AND p.date BETWEEN n.namedt AND n.nameendt
    QUALIFY row_number() OVER (PARTITION BY p.permno, p.date ORDER BY n.namedt DESC) = 1
), ended AS (
    SELECT named.*, d.dlstcd, d.dlret, d.dlretx,
        CASE WHEN dlstcd IN (500, 520, 580, 584) OR dlstcd BETWEEN 551 AND 574 THEN -3e-1
             WHEN dlstcd >= 200 THEN -1e0 END AS assumed
    FROM named
    LEFT JOIN msedelist AS d ON d.permno = named.permno AND last_day(dlstdt) = last_day(date)
)
SELECT date, permno, permco, shrcd, exchcd, comnam, shrcls,
    coalesce(ret, dlret, assumed) AS ret, coalesce(retx, dlretx, assumed) AS retx,
    coalesce(dlret, assumed) AS dlret, coalesce(dlretx, assumed) AS dlretx, dlstcd,
    prc, altprc, vol, ended.shrout * 1000 AS shrout, cfacshr, cfacpr, naics, siccd,
    ended.shrout * 1000 * cfacshr AS adj_shrout,
    abs(prc) / nullif(cfacpr, 0) AS adj_prc,
    adj_prc * adj_shrout AS market_cap
FROM ended

-- uses: link_extract
SELECT DISTINCT p.permno, p.date, s.gvkey, s.iid, s.datadate, abs(p.prc) AS price, s.prccm,
    s.prccm / nullif(abs(p.prc), 0) - 1 AS price_gap
FROM msf AS p
JOIN link_extract AS l
    ON l.permno = p.permno AND linkdt <= p.date AND (linkenddt IS NULL OR linkenddt >= p.date)
JOIN secm AS s ON s.gvkey = l.gvkey AND last_day(s.datadate) = last_day(p.date)

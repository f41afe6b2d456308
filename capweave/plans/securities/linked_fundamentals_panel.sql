-- uses: security_panel, link_extract
WITH owned AS (
    SELECT p.permno, date, gvkey, market_cap
    FROM security_panel AS p
    LEFT JOIN link_extract AS l
        ON l.permno = p.permno AND date BETWEEN linkdt AND coalesce(linkenddt, DATE '9999-12-31')
    QUALIFY row_number() OVER (
        PARTITION BY p.permno, date ORDER BY linkprim = 'P' DESC, linkdt DESC, gvkey
    ) = 1
), accounts AS (
    SELECT * FROM funda WHERE (indfmt, consol, datafmt) = ('INDL', 'C', 'STD')
)
SELECT permno, date, o.gvkey, datadate, market_cap, (assets - liabilities) * 1e6 AS book_equity,
    book_equity / nullif(market_cap, 0) AS book_to_market
FROM owned AS o ASOF LEFT JOIN accounts AS a ON a.gvkey = o.gvkey AND date >= datadate

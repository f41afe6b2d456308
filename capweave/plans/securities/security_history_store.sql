-- uses: security_panel, membership_extract
WITH dated AS (
    SELECT permno, date, ret, market_cap, 12 * year(date) + month(date) AS month,
        lag(date) OVER (PARTITION BY permno ORDER BY date) AS previous_date
    FROM security_panel
), monthly AS (
    SELECT permno, month,
        arg_max(ret, date) FILTER (ret IS NOT NULL) AS ret,
        arg_max(market_cap, date) FILTER (market_cap IS NOT NULL) AS market_cap
    FROM dated
    GROUP BY permno, month
), yearly AS (
    SELECT permno, month + back AS month, product(1 + ret) - 1 AS past_year_return
    FROM monthly, range(1, 13) AS steps(back)
    GROUP BY 1, 2
    HAVING count(ret) = 12
)
SELECT p.permno, p.date, p.ret, p.market_cap, previous_date, earlier.market_cap AS l1_market_cap,
    later.ret AS next_ret, past_year_return,
    EXISTS (
        SELECT 1 FROM membership_extract AS m
        WHERE m.permno = p.permno AND p.date BETWEEN mbrstartdt AND mbrenddt
    ) AS is_member
FROM dated AS p
LEFT JOIN monthly AS earlier ON earlier.permno = p.permno AND earlier.month = p.month - 1
LEFT JOIN monthly AS later ON later.permno = p.permno AND later.month = p.month + 1
LEFT JOIN yearly ON yearly.permno = p.permno AND yearly.month = p.month

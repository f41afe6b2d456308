-- uses: rebalance_calendar
WITH members AS (
    SELECT DISTINCT indno, p.permno, date, market_cap, abs(prc) * shrout AS cap
    FROM index_rows AS p
    JOIN membership_extract AS m ON m.permno = p.permno AND date BETWEEN mbrstartdt AND mbrenddt
), totals AS (
    SELECT indno, date, count(*) AS n, sum(market_cap) AS market_cap, sum(cap) AS total_cap
    FROM members GROUP BY ALL
), gains AS (
    SELECT indno, c.date, sum(cap / nullif(total_cap, 0) * retx) AS gain
    FROM members JOIN totals USING (indno, date)
    JOIN rebalance_calendar AS c ON c.bought_on = members.date
    JOIN index_rows AS r ON r.date = c.date AND r.permno = members.permno
    GROUP BY ALL
), grid AS (
    SELECT *, unnest((SELECT list(DISTINCT indno) FROM membership)) AS indno FROM rebalance_calendar
)
SELECT indno, date, coalesce(n, 0) AS n_constituents, coalesce(market_cap, 0) AS index_market_cap,
    IF(bought_on IS NULL, NULL, coalesce(gain, 0)) AS ret_approx_b
FROM grid LEFT JOIN totals USING (indno, date) LEFT JOIN gains USING (indno, date)

-- uses: rebalance_calendar, member_market_cap
WITH valued AS (
    SELECT * FROM index_rows WHERE is_member AND market_cap > 0 AND adj_prc > 0
), moves AS (
    SELECT c.date, count(*) AS n,
        sum(earlier.market_cap * later.adj_prc / earlier.adj_prc) / sum(earlier.market_cap) AS move
    FROM rebalance_calendar AS c
    JOIN valued AS later ON later.date = c.date
    JOIN valued AS earlier ON earlier.date = previous_date AND earlier.permno = later.permno
    GROUP BY ALL
), levels AS (
    SELECT date, coalesce(n, 0) AS n_continuing, index_market_cap,
        100 * product(coalesce(move, 1)) OVER (ORDER BY date) AS index_level
    FROM member_market_cap LEFT JOIN moves USING (date)
)
SELECT *, index_market_cap / index_level AS divisor FROM levels

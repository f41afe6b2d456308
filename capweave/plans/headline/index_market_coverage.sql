-- uses: member_market_cap, index_method_b, value_weighted_index
WITH market AS (
    SELECT date, count(*) AS n_securities, sum(market_cap) AS total_cap
    FROM index_rows GROUP BY date
)
SELECT date, n_securities, n_constituents, index_market_cap / nullif(total_cap, 0) AS cap_share,
    vwretx AS market_return, ret_approx_b AS index_return, ret_approx_b - vwretx AS excess_return
FROM market
JOIN member_market_cap USING (date)
JOIN index_method_b USING (date)
LEFT JOIN value_weighted_index USING (date)

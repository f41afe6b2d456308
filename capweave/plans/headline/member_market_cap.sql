-- uses: index_rows
SELECT date, coalesce(sum(market_cap) FILTER (is_member), 0) AS index_market_cap,
    count(*) FILTER (is_member) AS n_constituents
FROM index_rows GROUP BY date

-- uses: member_market_cap, benchmark_extract
WITH matched AS (
    SELECT date, spindx, sprtrn, index_market_cap, n_constituents,
        index_market_cap / nullif(first_value(index_market_cap) OVER days, 0)
            * first_value(spindx) OVER days AS index_market_cap_norm,
        index_market_cap / nullif(lag(index_market_cap) OVER days, 0) - 1 AS ret_approx_a
    FROM member_market_cap JOIN benchmark_extract ON caldt = date
    WINDOW days AS (ORDER BY date)
)
SELECT *,
    IF(ret_approx_a IS NULL, NULL, product(1 + ret_approx_a) OVER (ORDER BY date))
        AS cumret_approx_a,
    IF(sprtrn IS NULL, NULL, product(1 + sprtrn) OVER (ORDER BY date)) AS index_cumret
FROM matched

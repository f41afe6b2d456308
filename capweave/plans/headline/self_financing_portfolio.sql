-- uses: holding_returns
WITH drifted AS (
    SELECT date, weight * product(1 + coalesce(retx, 0))
        OVER (PARTITION BY permno, bought_on ORDER BY date) AS holding
    FROM holding_returns
), multiples AS (
    SELECT date, rebalances, coalesce(sum(holding), 1) AS multiple
    FROM rebalance_calendar LEFT JOIN drifted USING (date) GROUP BY ALL
), valued AS (
    SELECT date, multiple * coalesce(product(multiple) FILTER (rebalances) OVER (
        ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 1) AS portfolio_value
    FROM multiples
)
SELECT *,
    portfolio_value / nullif(lag(portfolio_value) OVER (ORDER BY date), 0) - 1 AS portfolio_return
FROM valued

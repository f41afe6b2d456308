-- uses: holding_returns
SELECT date, IF(c.bought_on IS NULL, NULL, coalesce(sum(weight * retx), 0)) AS ret_approx_b
FROM rebalance_calendar AS c LEFT JOIN holding_returns USING (date)
GROUP BY date, c.bought_on

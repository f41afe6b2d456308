-- uses: index_rows
-- Each date with the latest quarterly rebalance up to it, and the latest strictly before it.
WITH days AS (
    SELECT date, date = min(date) OVER () OR month(date) % 3 = 0 AS rebalances
    FROM (SELECT DISTINCT date FROM index_rows)
), closes AS (
    SELECT *, max(date) FILTER (rebalances) OVER (ORDER BY date) AS rebalanced_on FROM days
)
SELECT *, lag(rebalanced_on) OVER (ORDER BY date) AS bought_on,
    lag(date) OVER (ORDER BY date) AS previous_date
FROM closes

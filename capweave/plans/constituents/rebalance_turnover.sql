-- uses: holding_returns
WITH compared AS (
    SELECT date, permno, bought.weight AS new_weight, sold.weight AS old_weight
    FROM (SELECT * FROM member_weights WHERE weight IS NOT NULL) AS bought
    FULL JOIN holding_returns AS sold USING (date, permno)
)
SELECT date, count(new_weight) AS n_held,
    count(new_weight) FILTER (old_weight IS NULL) AS n_added,
    count(old_weight) FILTER (new_weight IS NULL) AS n_removed,
    sum(abs(coalesce(new_weight, 0) - coalesce(old_weight, 0))) / 2 AS turnover
FROM rebalance_calendar LEFT JOIN compared USING (date)
WHERE rebalances AND bought_on IS NOT NULL
GROUP BY date

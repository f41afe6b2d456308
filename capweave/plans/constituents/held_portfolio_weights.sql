-- uses: rebalance_calendar, member_weights
SELECT c.date, permno, rebalanced_on, weight
FROM rebalance_calendar AS c JOIN member_weights AS w ON w.date = rebalanced_on
WHERE weight IS NOT NULL

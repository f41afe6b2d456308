-- uses: rebalance_calendar, member_weights
-- Each security held during a month, with its weight and its return, if it has one.
SELECT c.date, c.bought_on, w.permno, w.weight, r.retx
FROM rebalance_calendar AS c
JOIN member_weights AS w ON w.date = c.bought_on AND w.weight IS NOT NULL
LEFT JOIN index_rows AS r ON r.date = c.date AND r.permno = w.permno

WITH days AS (
    SELECT *, trade_ts::DATE - greatest(isodow(trade_ts) - 5, 0)::INT AS business_day
    FROM repo_trades
), closes AS (
    SELECT cusip, business_day, last(rate ORDER BY trade_ts, trade_id) AS close_rate
    FROM days WHERE cusip IS NOT NULL AND rate IS NOT NULL GROUP BY ALL
)
SELECT cusip, business_day, close_rate, l5_close_rate
FROM closes
FULL JOIN (
    SELECT cusip, business_day + 7 AS business_day, close_rate AS l5_close_rate FROM closes
) USING (cusip, business_day)
WHERE business_day <= (SELECT max(business_day) FROM days)

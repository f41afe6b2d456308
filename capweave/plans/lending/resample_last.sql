WITH periods AS (
    SELECT *, unnest(['hour', 'day', 'week', 'month', 'quarter', 'year']) AS frequency
    FROM repo_trades WHERE cusip IS NOT NULL AND rate IS NOT NULL
)
SELECT frequency, cusip,
    date_trunc(frequency, trade_ts)
        + IF(frequency = 'hour', INTERVAL 0 DAY, ('1 ' || frequency)::INTERVAL - INTERVAL 1 DAY)
        AS period_label,
    last(rate ORDER BY trade_ts, trade_id) AS last_rate
FROM periods GROUP BY ALL

SELECT trade_id, cusip, trade_ts,
    CASE WHEN start_leg_amount IS NOT NULL
        THEN sum(start_leg_amount) OVER (PARTITION BY cusip ORDER BY trade_ts, trade_id)
    END AS running_amount
FROM (SELECT DISTINCT * FROM repo_trades WHERE cusip IS NOT NULL)

SELECT date_trunc('hour', trade_ts) AS hour_start, trade_direction, count(*) AS n_trades,
    coalesce(sum(start_leg_amount), 0) AS total_amount,
    sum(rate * start_leg_amount)
        / nullif(sum(start_leg_amount) FILTER (rate IS NOT NULL), 0) AS weighted_rate
FROM (SELECT DISTINCT * FROM repo_trades WHERE trade_direction IS NOT NULL)
GROUP BY ALL

SELECT bus_dt, trade_direction, count(rate * start_leg_amount) AS n_used,
    sum(rate * start_leg_amount)
        / nullif(sum(start_leg_amount) FILTER (rate IS NOT NULL), 0) AS weighted_rate
FROM repo_trades WHERE bus_dt IS NOT NULL AND trade_direction IS NOT NULL
GROUP BY bus_dt, trade_direction

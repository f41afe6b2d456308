SELECT trade_id, last_day(trade_ts) AS month_end,
    last_day(make_date(year(trade_ts), 3 * quarter(trade_ts), 1)) AS quarter_end,
    date_trunc('quarter', trade_ts)::DATE - 1 AS previous_quarter_end,
    quarter_end + 1 AS next_quarter_start, month(trade_ts) % 3 = 0 AS is_rebalance_month
FROM repo_trades

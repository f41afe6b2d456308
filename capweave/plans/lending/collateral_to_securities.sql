-- uses: cusip_check_digits
SELECT permno, date, cusip9, count(*) AS n_trades,
    coalesce(sum(start_leg_amount), 0) AS total_amount,
    sum(rate * start_leg_amount)
        / nullif(sum(start_leg_amount) FILTER (rate IS NOT NULL), 0) AS weighted_rate,
    total_amount / nullif(abs(prc) * shrout * 1000, 0) AS share_of_cap
FROM msf JOIN cusip_check_digits USING (permno, date)
JOIN (SELECT DISTINCT * FROM repo_trades) AS t
    ON t.cusip = cusip9 AND last_day(trade_ts) = last_day(date)
GROUP BY permno, date, cusip9, prc, shrout

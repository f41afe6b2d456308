-- uses: user_group_summaries
SELECT trade_id, cusip, rate, n_used, skewness AS rate_skewness,
    (rate - mean) / deviation AS rate_score
FROM repo_trades LEFT JOIN user_group_summaries USING (cusip)

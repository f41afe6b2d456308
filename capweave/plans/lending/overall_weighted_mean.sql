WITH totals AS (
    SELECT count(*) AS n_rows, count(rate * start_leg_amount) AS n_complete,
        sum(rate * start_leg_amount)
            / nullif(sum(start_leg_amount) FILTER (rate IS NOT NULL), 0) AS complete_mean
    FROM repo_trades
)
SELECT n_rows, n_complete, IF(n_rows = n_complete, complete_mean, NULL) AS strict_mean,
    complete_mean
FROM totals

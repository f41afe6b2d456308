WITH counts AS (
    SELECT column_name, value, count(*) AS n_rows,
        100 * n_rows / (SELECT count(*) FROM repo_trades) AS freq
    FROM repo_trades UNPIVOT INCLUDE NULLS (value FOR column_name IN (bus_tenor_bin, cusip))
    GROUP BY column_name, value
)
SELECT *,
    sum(freq) OVER (PARTITION BY column_name ORDER BY n_rows DESC, value NULLS LAST) AS cum_freq
FROM counts

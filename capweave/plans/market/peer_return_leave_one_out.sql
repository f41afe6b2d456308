-- uses: weighted_panel
WITH sized AS (
    SELECT *, IF(ret IS NOT NULL AND industry IS NOT NULL, nullif(abs(weight), 0), NULL) AS w
    FROM weighted_panel
)
SELECT permno, date, industry, count(w) OVER peers AS n_peers,
    sum(w * ret) OVER peers / sum(w) OVER peers AS peer_return
FROM sized
WINDOW peers AS (
    PARTITION BY date, industry ORDER BY permno
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)

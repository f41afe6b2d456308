WITH filled AS (
    SELECT permno, date, abs(prc) / nullif(cfacpr, 0) AS adj_prc,
        last_value(adj_prc IGNORE NULLS) OVER (PARTITION BY permno ORDER BY date) AS known
    FROM msf
)
SELECT permno, date, adj_prc,
    known / nullif(lag(known) OVER (PARTITION BY permno ORDER BY date), 0) - 1 AS price_change
FROM filled

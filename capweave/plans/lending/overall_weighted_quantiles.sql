WITH percents AS (
    SELECT unnest([0, 1, 5, 25, 50, 75, 95, 99, 100]) AS percent
), middles AS (
    SELECT rate, sum(start_leg_amount) OVER () AS total,
        sum(start_leg_amount) OVER (ORDER BY rate, start_leg_amount ROWS UNBOUNDED PRECEDING)
            - start_leg_amount / 2 AS middle
    FROM repo_trades WHERE rate IS NOT NULL AND start_leg_amount >= 0
), placed AS (
    SELECT rate, false AS old_style, middle / nullif(total, 0) AS place FROM middles
    UNION ALL
    SELECT rate, true,
        (middle - min(middle) OVER ()) / nullif(max(middle) OVER () - min(middle) OVER (), 0)
    FROM middles
), around AS (
    SELECT percent, old_style, percent / 100 AS q,
        max([place, rate]) FILTER (place <= percent / 100) AS lo,
        min([place, rate]) FILTER (place > percent / 100) AS hi,
        coalesce(lo[2] + (hi[2] - lo[2]) * (q - lo[1]) / (hi[1] - lo[1]), lo[2], hi[2]) AS value
    FROM (SELECT *, unnest((SELECT list(percent) FROM percents)) AS percent FROM placed)
    GROUP BY percent, old_style
)
SELECT percent, max(value) FILTER (NOT old_style) AS rate_quantile,
    max(value) FILTER (old_style) AS rate_quantile_old_style
FROM percents LEFT JOIN around USING (percent) GROUP BY percent

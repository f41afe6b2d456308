-- uses: rebalance_calendar, member_weights
WITH days AS (
    SELECT date, previous_date IS NULL AS is_first,
        unnest(['monthly', 'quarterly', 'annual']) AS schedule, unnest([1, 3, 12]) AS step
    FROM rebalance_calendar
), anchored AS (
    SELECT *, max(date) FILTER (is_first OR month(date) % step = 0) OVER (
        PARTITION BY schedule ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS bought_on
    FROM days
), earned AS (
    SELECT schedule, a.date, IF(is_first, NULL, coalesce(sum(weight * retx), 0)) AS portfolio_return
    FROM anchored AS a
    LEFT JOIN member_weights AS w ON w.date = bought_on
    LEFT JOIN index_rows AS r ON r.date = a.date AND r.permno = w.permno
    GROUP BY schedule, a.date, is_first
)
SELECT earned.*,
    CASE WHEN portfolio_return IS NOT NULL
        THEN product(1 + portfolio_return) OVER (PARTITION BY schedule ORDER BY date) END AS growth,
    portfolio_return - sprtrn AS tracking_gap
FROM earned LEFT JOIN msix ON caldt = date

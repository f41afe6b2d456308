WITH placed AS (
    SELECT bus_dt, rate, (sum(start_leg_amount) OVER rising - start_leg_amount / 2)
        / nullif(sum(start_leg_amount) OVER (PARTITION BY bus_dt), 0) AS place
    FROM repo_trades WHERE bus_dt IS NOT NULL AND rate IS NOT NULL AND start_leg_amount >= 0
    WINDOW rising AS (PARTITION BY bus_dt ORDER BY rate, start_leg_amount ROWS UNBOUNDED PRECEDING)
), around AS (
    SELECT bus_dt, q,
        max([place, rate]) FILTER (place <= q) AS lo, min([place, rate]) FILTER (place > q) AS hi,
        coalesce(lo[2] + (hi[2] - lo[2]) * (q - lo[1]) / (hi[1] - lo[1]), lo[2], hi[2]) AS value
    FROM (SELECT *, unnest([25e-2, 5e-1, 75e-2]) AS q FROM placed) GROUP BY bus_dt, q
), smoothed AS (
    SELECT bus_dt, q, IF(count(value) OVER recent = 5, 100 * avg(value) OVER recent, NULL) AS points
    FROM around WINDOW recent AS (PARTITION BY q ORDER BY bus_dt ROWS 4 PRECEDING)
)
SELECT bus_dt, max(points) FILTER (q = 0.25) AS lower,
    max(points) FILTER (q = 0.5) AS median, max(points) FILTER (q = 0.75) AS upper
FROM smoothed GROUP BY bus_dt

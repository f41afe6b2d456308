-- uses: weighted_panel
WITH placed AS (
    SELECT date, ret, abs(weight) AS w,
        (sum(w) OVER rising - w / 2) / sum(w) OVER (PARTITION BY date) AS place,
        sum(w * ret) OVER (PARTITION BY date) / sum(w) OVER (PARTITION BY date) AS mean
    FROM weighted_panel WHERE ret IS NOT NULL AND weight <> 0
    WINDOW rising AS (PARTITION BY date ORDER BY ret, abs(weight) ROWS UNBOUNDED PRECEDING)
), around AS (
    SELECT date, q, count(*) AS n_used,
        sqrt(sum(w * (ret - mean) ^ 2) / nullif(sum(w) * (n_used - 1) / n_used, 0)) AS dispersion,
        max([place, ret]) FILTER (place <= q) AS lo, min([place, ret]) FILTER (place > q) AS hi,
        coalesce(lo[2] + (hi[2] - lo[2]) * (q - lo[1]) / (hi[1] - lo[1]), lo[2], hi[2]) AS value
    FROM (SELECT *, unnest([25e-2, 5e-1, 75e-2]) AS q FROM placed) GROUP BY date, q
)
SELECT date, max(n_used) AS n_used, max(value) FILTER (q = 0.25) AS lower,
    max(value) FILTER (q = 0.5) AS median, max(value) FILTER (q = 0.75) AS upper,
    max(dispersion) AS dispersion
FROM around GROUP BY date

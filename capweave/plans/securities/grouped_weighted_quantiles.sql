WITH placed AS (
    SELECT permco, ret,
        (sum(vol) OVER (PARTITION BY permco ORDER BY ret, vol ROWS UNBOUNDED PRECEDING) - vol / 2)
            / nullif(sum(vol) OVER (PARTITION BY permco), 0) AS place
    FROM msf WHERE ret IS NOT NULL AND vol >= 0
), around AS (
    SELECT permco, q, count(*) AS n_used,
        max([place, ret]) FILTER (place <= q) AS lo, min([place, ret]) FILTER (place > q) AS hi,
        coalesce(lo[2] + (hi[2] - lo[2]) * (q - lo[1]) / (hi[1] - lo[1]), lo[2], hi[2]) AS value
    FROM (SELECT *, unnest([25e-2, 5e-1, 75e-2]) AS q FROM placed) GROUP BY permco, q
)
SELECT permco, n_used, max(value) FILTER (q = 0.25) AS q25,
    max(value) FILTER (q = 0.5) AS q50, max(value) FILTER (q = 0.75) AS q75
FROM around GROUP BY permco, n_used

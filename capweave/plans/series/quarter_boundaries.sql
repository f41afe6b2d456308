WITH quarters AS (
    SELECT min(date) AS earliest, max(date) AS latest, unnest(generate_series(
        date_trunc('quarter', min(date)), max(date) + INTERVAL 3 MONTH, INTERVAL 3 MONTH
    ))::DATE - 1 AS quarter_end
    FROM msf
)
SELECT quarter_end, quarter_end BETWEEN earliest AND latest AS within_span, count(date) AS n_rows
FROM quarters LEFT JOIN msf ON date_trunc('quarter', date) = date_trunc('quarter', quarter_end)
GROUP BY ALL

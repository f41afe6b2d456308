-- uses: security_panel
-- Panel rows with their industry, their signed cap, and that of the month before as weight.
WITH monthly AS (
    SELECT permno, last_day(date) AS month_end, arg_max(shrout * altprc, date) AS weight
    FROM security_panel WHERE shrout * altprc IS NOT NULL GROUP BY ALL
)
SELECT p.*, floor(siccd / 100)::INT AS industry, shrout * altprc AS cap, weight
FROM security_panel AS p
LEFT JOIN monthly AS m
    ON m.permno = p.permno AND m.month_end = date_trunc('month', p.date)::DATE - 1

-- uses: weighted_panel
SELECT date,
    sum(weight * ret) / nullif(sum(weight) FILTER (ret IS NOT NULL), 0) AS vwretd,
    sum(weight * retx) / nullif(sum(weight) FILTER (retx IS NOT NULL), 0) AS vwretx,
    coalesce(sum(cap), 0) AS totval
FROM weighted_panel
WHERE date > (SELECT min(date) FROM weighted_panel)
GROUP BY date

-- uses: weighted_panel
SELECT industry, date, count(*) AS totcnt, avg(ret) AS ewretd,
    sum(weight * ret) / nullif(sum(weight) FILTER (ret IS NOT NULL), 0) AS vwretd,
    coalesce(sum(cap), 0) AS totval
FROM weighted_panel WHERE industry IS NOT NULL GROUP BY industry, date

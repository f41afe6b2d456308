SELECT date, avg_return, ewretd, avg_rate
FROM (SELECT date, avg(ret) AS avg_return FROM msf GROUP BY date)
FULL JOIN (SELECT caldt AS date, ewretd FROM msix) USING (date)
FULL JOIN (
    SELECT bus_dt AS date, avg(rate) AS avg_rate
    FROM repo_trades WHERE bus_dt IS NOT NULL GROUP BY 1
) USING (date)
WHERE coalesce(avg_return, ewretd, avg_rate) IS NOT NULL

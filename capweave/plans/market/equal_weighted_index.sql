-- uses: security_panel
SELECT date, avg(ret) AS ewretd, avg(retx) AS ewretx, count(*) AS totcnt
FROM security_panel GROUP BY date

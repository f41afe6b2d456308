-- uses: all_share_types
SELECT date, avg(ret) AS ewretd, avg(retx) AS ewretx, count(*) AS totcnt
FROM all_share_types WHERE shrcd IN (10, 11, 20, 21, 40, 41, 70, 71, 73) GROUP BY date

SELECT date, exchcd, count(*) AS n_rows, avg(ret) AS avg_return,
    count(*) FILTER (regexp_full_match(cusip, '[0-9A-Z]{8}')) AS n_plain_cusips
FROM msf LEFT JOIN msenames ON msf.permno = msenames.permno AND namedt <= date AND date <= nameendt
GROUP BY ALL

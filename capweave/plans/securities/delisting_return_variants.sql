SELECT p.permno, date, dlstcd, dlret, ret AS ret_none,
    coalesce(ret, dlret, CASE WHEN dlstcd IN (500, 520, 580, 584) OR dlstcd BETWEEN 551 AND 574
        THEN -3e-1 END) AS ret_performance,
    coalesce(ret_performance, CASE WHEN dlstcd >= 200 THEN -1e0 END) AS ret_imputed,
    IF(ret IS NULL, nullif(dlret, 0), ret + coalesce(dlret, 0)) AS ret_additive
FROM msf AS p
LEFT JOIN msedelist AS d ON d.permno = p.permno AND last_day(dlstdt) = last_day(date)

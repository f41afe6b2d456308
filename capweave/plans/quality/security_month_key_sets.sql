WITH stored AS (SELECT permno, date FROM msf), delivered AS (SELECT permno, date FROM msf_updates)
SELECT *, 'both' AS found_in FROM (FROM stored INTERSECT FROM delivered)
UNION ALL SELECT *, 'msf' FROM (FROM stored EXCEPT FROM delivered)
UNION ALL SELECT *, 'msf_updates' FROM (FROM delivered EXCEPT FROM stored)

SELECT column_name, value, count(*) AS n_rows, count(DISTINCT permno) AS n_securities,
    rank() OVER (PARTITION BY column_name ORDER BY count(*) DESC) AS count_rank
FROM (SELECT permno, mbrflg, indfam::VARCHAR AS indfam, indno::VARCHAR AS indno FROM membership)
UNPIVOT (value FOR column_name IN (mbrflg, indfam, indno))
GROUP BY column_name, value

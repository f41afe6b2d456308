-- uses: holding_returns
SELECT year(date)::INT AS year, permno, count(*) AS n_held, count(*) - count(retx) AS n_missing,
    sum(weight * coalesce(retx, 0)) AS contribution
FROM holding_returns GROUP BY ALL

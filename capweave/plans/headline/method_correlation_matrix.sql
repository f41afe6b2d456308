-- uses: headline_returns
SELECT a.name AS series_a, b.name AS series_b, count(a.ret + b.ret) AS n_pairs,
    nullif(corr(a.ret, b.ret), 'NaN') AS correlation
FROM headline_returns AS a JOIN headline_returns AS b USING (date)
GROUP BY ALL

-- uses: market_returns
SELECT a.series AS series_a, b.series AS series_b, count(a.ret + b.ret) AS n_pairs,
    nullif(corr(a.ret, b.ret), 'NaN') AS correlation
FROM market_returns AS a JOIN market_returns AS b USING (date)
GROUP BY ALL

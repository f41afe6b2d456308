-- uses: benchmark_extract, value_weighted_index, equal_weighted_index
SELECT caldt AS date, b.* EXCLUDE (caldt),
    v.vwretd AS vwretd_manual, v.vwretx AS vwretx_manual, v.totval AS totval_manual,
    e.ewretd AS ewretd_manual, e.ewretx AS ewretx_manual, e.totcnt AS totcnt_manual
FROM benchmark_extract AS b
JOIN value_weighted_index AS v ON v.date = caldt
JOIN equal_weighted_index AS e ON e.date = caldt

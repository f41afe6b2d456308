-- uses: market_index_compare
-- The eight return series of the comparison, in long form.
SELECT date, totcnt, totcnt_manual, series, ret
FROM market_index_compare
UNPIVOT INCLUDE NULLS (ret FOR series IN (
    vwretd, vwretx, ewretd, ewretx, vwretd_manual, vwretx_manual, ewretd_manual, ewretx_manual
))

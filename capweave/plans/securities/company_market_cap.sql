WITH issuers AS (
    SELECT permco, date, count(*) AS n_securities, sum(abs(prc) * shrout * 1000) AS company_cap,
        first(permno ORDER BY abs(prc) * shrout DESC, permno)
            FILTER (prc * shrout IS NOT NULL) AS main_permno
    FROM msf GROUP BY permco, date
)
SELECT *, max(company_cap) OVER (PARTITION BY permco ORDER BY date) AS peak_cap FROM issuers

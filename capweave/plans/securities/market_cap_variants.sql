SELECT permno, date, shrout * 1000 * altprc AS signed_cap, shrout * 1000 * abs(prc) AS plain_cap,
    abs(prc) / nullif(cfacpr, 0) * (shrout * 1000 * cfacshr) AS adjusted_cap,
    iwf, plain_cap * coalesce(iwf, 1) AS float_cap
FROM msf LEFT JOIN float_factors USING (permno)

SELECT variable, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
    quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM msf UNPIVOT INCLUDE NULLS (
    value FOR variable IN (ret, retx, prc, altprc, vol, shrout, cfacshr, cfacpr)
)
GROUP BY variable

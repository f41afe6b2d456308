WITH periods AS (
    SELECT *, unnest(['ret', 'retx']) AS variable
    FROM (VALUES ('full', 1947, 2023), ('early', 1947, 1990), ('late', 1990, 2023))
        AS p (period_name, first_year, last_year)
), observed AS (
    SELECT period_name, variable, IF(variable = 'ret', ret, retx) AS value
    FROM periods LEFT JOIN msf ON year(date) BETWEEN first_year AND last_year
)
SELECT period_name, variable, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
    quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM observed GROUP BY period_name, variable

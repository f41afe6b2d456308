-- uses: index_approximations
SELECT 'security_panel' AS table_name, count(*) AS n_rows,
    min(date) AS first_date, max(date) AS last_date, 1 AS built_in_run
FROM security_panel
UNION ALL
SELECT 'benchmark_extract', count(*), min(caldt), max(caldt), 1 FROM benchmark_extract
UNION ALL
SELECT 'membership_extract', count(*), min(mbrstartdt), max(mbrstartdt), 1 FROM membership_extract
UNION ALL
SELECT 'index_approximations', count(*), min(date), max(date), 2 FROM index_approximations

WITH months AS (
    SELECT DISTINCT date_trunc('month', issued_at) AS month FROM msf_updates
), versions AS (
    SELECT 0 AS version, NULL AS month
    UNION ALL
    SELECT (row_number() OVER (ORDER BY month))::INT, month FROM months
), candidates AS (
    SELECT version, permno, date, ret, prc, shrout, NULL AS update_id, NULL AS issued_at,
        false AS withdrawn
    FROM versions, msf
    UNION ALL
    SELECT version, permno, date, ret, prc, shrout, update_id, issued_at, withdrawn
    FROM versions JOIN msf_updates ON date_trunc('month', issued_at) <= month
), winners AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (
        PARTITION BY version, permno, date ORDER BY issued_at DESC NULLS LAST, update_id DESC
    ) = 1
)
SELECT version, date, count(*) AS n_rows, count(update_id) AS n_updated, avg(ret) AS avg_return,
    coalesce(sum(abs(prc) * shrout * 1000), 0) AS total_cap
FROM winners
WHERE NOT withdrawn
GROUP BY version, date

WITH delivered AS (
    SELECT (dense_rank() OVER (ORDER BY date_trunc('month', issued_at)))::INT AS version, *
    FROM msf_updates
), published AS (
    SELECT 0 AS version, false AS withdrawn, * FROM msf
    UNION ALL BY NAME
    SELECT * FROM delivered
    QUALIFY row_number() OVER (
        PARTITION BY version, permno, date ORDER BY issued_at DESC, update_id DESC
    ) = 1
), steps AS (
    SELECT version, permno, date, IF(withdrawn, NULL, published) AS standing,
        lag(IF(withdrawn, NULL, published))
            OVER (PARTITION BY permno, date ORDER BY version) AS earlier
    FROM published
), compared AS (
    SELECT version, permno, date,
        CASE WHEN earlier IS NULL THEN 'added' WHEN standing IS NULL THEN 'withdrawn'
            ELSE 'corrected' END AS change,
        IF(change <> 'corrected', NULL, concat_ws(',',
            IF(earlier.permco IS DISTINCT FROM standing.permco, 'permco', NULL),
            IF(earlier.cusip IS DISTINCT FROM standing.cusip, 'cusip', NULL),
            IF(earlier.ret IS DISTINCT FROM standing.ret, 'ret', NULL),
            IF(earlier.retx IS DISTINCT FROM standing.retx, 'retx', NULL),
            IF(earlier.prc IS DISTINCT FROM standing.prc, 'prc', NULL),
            IF(earlier.altprc IS DISTINCT FROM standing.altprc, 'altprc', NULL),
            IF(earlier.vol IS DISTINCT FROM standing.vol, 'vol', NULL),
            IF(earlier.shrout IS DISTINCT FROM standing.shrout, 'shrout', NULL),
            IF(earlier.cfacshr IS DISTINCT FROM standing.cfacshr, 'cfacshr', NULL),
            IF(earlier.cfacpr IS DISTINCT FROM standing.cfacpr, 'cfacpr', NULL)
        )) AS changed_columns,
        earlier.ret AS old_ret, standing.ret AS new_ret
    FROM steps
    WHERE version > 0 AND (earlier IS NOT NULL OR standing IS NOT NULL)
)
SELECT * FROM compared WHERE changed_columns IS DISTINCT FROM ''

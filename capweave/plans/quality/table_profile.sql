WITH figures AS (
    SELECT 'msf' AS table_name, * FROM (
        SELECT (typeof(any_value(COLUMNS(*))), count(*),
            count(COLUMNS(*)), count(DISTINCT COLUMNS(*)))
        FROM msf
    ) UNPIVOT (figure FOR column_name IN (*))
    UNION ALL
    SELECT 'msenames', * FROM (
        SELECT (typeof(any_value(COLUMNS(*))), count(*),
            count(COLUMNS(*)), count(DISTINCT COLUMNS(*)))
        FROM msenames
    ) UNPIVOT (figure FOR column_name IN (*))
    UNION ALL
    SELECT 'msedelist', * FROM (
        SELECT (typeof(any_value(COLUMNS(*))), count(*),
            count(COLUMNS(*)), count(DISTINCT COLUMNS(*)))
        FROM msedelist
    ) UNPIVOT (figure FOR column_name IN (*))
    UNION ALL
    SELECT 'msix', * FROM (
        SELECT (typeof(any_value(COLUMNS(*))), count(*),
            count(COLUMNS(*)), count(DISTINCT COLUMNS(*)))
        FROM msix
    ) UNPIVOT (figure FOR column_name IN (*))
    UNION ALL
    SELECT 'membership', * FROM (
        SELECT (typeof(any_value(COLUMNS(*))), count(*),
            count(COLUMNS(*)), count(DISTINCT COLUMNS(*)))
        FROM membership
    ) UNPIVOT (figure FOR column_name IN (*))
)
SELECT table_name, column_name,
    replace(replace(lower(figure[1]), 'varchar', 'string'), 'integer', 'int') AS data_type,
    figure[2] AS n_rows, figure[3] AS n_filled, figure[4] AS n_distinct
FROM figures

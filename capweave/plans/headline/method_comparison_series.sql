-- uses: index_approximations
WITH grown AS (
    SELECT *, first_value(spindx) OVER days AS base, row_number() OVER days = 1 AS is_first,
        IF(ret_approx_b IS NULL, NULL, product(1 + ret_approx_b) OVER days) AS cumret_approx_b
    FROM index_approximations WINDOW days AS (ORDER BY date)
)
SELECT date, spindx, ret_approx_b - sprtrn AS diff, ret_approx_a - ret_approx_b AS diff_a_less_b,
    cumret_approx_b, IF(is_first, spindx, base * cumret_approx_a) AS level_a,
    IF(is_first, spindx, base * cumret_approx_b) AS level_b
FROM grown

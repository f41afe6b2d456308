-- uses: member_weights
-- The members that are cut are the fewest of the largest that leave the next within the limit.
WITH ranked AS (
    SELECT date, permno, weight, 3 / count(*) OVER (PARTITION BY date) AS ceiling,
        row_number() OVER falling - 1 AS n_larger,
        sum(weight) OVER (falling ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS rest
    FROM member_weights WHERE weight > 0
    WINDOW falling AS (PARTITION BY date ORDER BY weight DESC, permno)
), factors AS (
    SELECT date, arg_min((1 - n_larger * ceiling) / rest, n_larger) AS factor
    FROM ranked WHERE weight * (1 - n_larger * ceiling) / rest <= ceiling GROUP BY date
)
SELECT date, permno, weight, least(ceiling, factor * weight) AS capped_weight
FROM ranked JOIN factors USING (date)

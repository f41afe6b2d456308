-- uses: weighted_panel, linked_fundamentals_panel
WITH closing AS (
    SELECT * FROM linked_fundamentals_panel
    QUALIFY date = max(date) OVER (PARTITION BY year(date), month(date))
), ranked AS (
    SELECT j.permno, year(j.date) AS formed, count(*) OVER (PARTITION BY j.date) AS n,
        row_number() OVER (PARTITION BY j.date ORDER BY j.market_cap, j.permno) AS by_size,
        row_number() OVER (PARTITION BY j.date ORDER BY d.book_to_market, j.permno) AS by_value
    FROM closing AS j JOIN closing AS d ON d.permno = j.permno AND year(d.date) = year(j.date) - 1
    WHERE month(j.date) = 6 AND month(d.date) = 12 AND j.market_cap > 0 AND d.book_to_market > 0
), portfolios AS (
    SELECT date, by_size <= n / 2 AS is_small,
        (by_value > 3 * n / 10)::INT + (by_value > 7 * n / 10)::INT AS tier, count(*) AS n_rows,
        sum(abs(weight) * ret) / nullif(sum(abs(weight)) FILTER (ret IS NOT NULL), 0) AS mean
    FROM weighted_panel AS p
    JOIN ranked AS r ON r.permno = p.permno AND formed = year(date) - (month(date) <= 6)::INT
    GROUP BY ALL
)
SELECT date, sum(n_rows)::BIGINT AS n_securities,
    max(mean) FILTER (is_small AND tier = 0) AS small_low,
    max(mean) FILTER (is_small AND tier = 1) AS small_mid,
    max(mean) FILTER (is_small AND tier = 2) AS small_high,
    max(mean) FILTER (NOT is_small AND tier = 0) AS big_low,
    max(mean) FILTER (NOT is_small AND tier = 1) AS big_mid,
    max(mean) FILTER (NOT is_small AND tier = 2) AS big_high,
    (small_low + small_mid + small_high) / 3 - (big_low + big_mid + big_high) / 3 AS size_factor,
    (small_high + big_high) / 2 - (small_low + big_low) / 2 AS value_factor
FROM portfolios GROUP BY date

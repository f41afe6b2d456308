-- uses: all_share_types
SELECT *
FROM all_share_types
WHERE shrcd IN (10, 11, 20, 21, 40, 41, 70, 71, 73)
    AND date BETWEEN DATE '1964-12-29' AND DATE '2022-12-31'

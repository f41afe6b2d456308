-- uses: index_rows
SELECT date, permno, abs(prc) * shrout AS cap,
    cap / nullif(sum(cap) OVER (PARTITION BY date), 0) AS weight
FROM index_rows WHERE is_member

-- uses: stream_price_upsert
SELECT *, NULL::BIGINT AS update_id FROM msf ANTI JOIN stream_price_upsert USING (permno, date)
UNION ALL BY NAME
SELECT * EXCLUDE (issued_at, withdrawn) FROM stream_price_upsert WHERE NOT withdrawn

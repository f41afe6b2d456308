SELECT DISTINCT ON (permno, date) * FROM msf_updates ORDER BY issued_at DESC, update_id DESC

WITH lefts AS (
    SELECT 'msf_membership' AS merge_name, [permno::VARCHAR] AS key FROM msf
    UNION SELECT 'msf_deliveries', [permno::VARCHAR, date::VARCHAR] FROM msf
    UNION SELECT 'funda_secm', [gvkey, datadate::VARCHAR] FROM funda
), rights AS (
    SELECT 'msf_membership' AS merge_name, [permno::VARCHAR] AS key FROM membership
    UNION SELECT 'msf_deliveries', [permno::VARCHAR, date::VARCHAR] FROM msf_updates
    UNION SELECT 'funda_secm', [gvkey, datadate::VARCHAR] FROM secm
), counts AS (
    SELECT name AS merge_name,
        (SELECT count(*) FROM lefts WHERE merge_name = name) AS n_left,
        (SELECT count(*) FROM rights WHERE merge_name = name) AS n_right,
        (SELECT count(*) FROM (FROM lefts UNION FROM rights) WHERE merge_name = name) AS n_union,
        (SELECT count(*) FROM (FROM lefts INTERSECT FROM rights) WHERE merge_name = name)
            AS n_intersection
    FROM (SELECT unnest(['msf_membership', 'msf_deliveries', 'funda_secm']) AS name)
)
SELECT *, n_union - n_intersection AS n_unmatched, n_left - n_intersection AS n_left_only,
    n_right - n_intersection AS n_right_only, n_intersection / nullif(n_union, 0) AS share_of_union,
    n_intersection / nullif(n_left, 0) AS share_of_left,
    n_intersection / nullif(n_right, 0) AS share_of_right
FROM counts

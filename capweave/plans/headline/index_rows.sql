-- uses: security_panel, membership_extract
-- The panel rows of the reconstruction window, marked as members or not.
SELECT *, EXISTS (
    SELECT 1 FROM membership_extract AS m
    WHERE m.permno = p.permno AND date BETWEEN mbrstartdt AND mbrenddt
) AS is_member
FROM security_panel AS p
WHERE date BETWEEN DATE '1990-01-31' AND DATE '2023-12-29'

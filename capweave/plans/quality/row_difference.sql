SELECT * EXCLUDE (issued_at, withdrawn)
FROM msf_updates AS u
WHERE NOT EXISTS (
    SELECT 1 FROM msf AS p
    WHERE p.permno = u.permno AND p.permco = u.permco AND p.date = u.date
        AND (p.cusip, p.ret, p.retx, p.prc, p.altprc, p.vol, p.shrout, p.cfacshr, p.cfacpr)
        IS NOT DISTINCT FROM
        (u.cusip, u.ret, u.retx, u.prc, u.altprc, u.vol, u.shrout, u.cfacshr, u.cfacpr)
)

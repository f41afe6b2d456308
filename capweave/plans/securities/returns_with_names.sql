SELECT p.permno, date, ret, namedt, comnam
FROM msf AS p
LEFT JOIN msenames AS n ON n.permno = p.permno AND date BETWEEN namedt AND nameendt

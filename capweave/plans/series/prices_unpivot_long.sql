SELECT permno, date, variable, value
FROM msf UNPIVOT INCLUDE NULLS (value FOR variable IN (ret, retx, prc, altprc, vol, shrout))

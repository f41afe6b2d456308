SELECT date, permno, cusip, shrout, prc, ret, retx FROM msf WHERE year(date) = 2023

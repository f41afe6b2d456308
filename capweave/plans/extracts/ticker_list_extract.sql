SELECT datadate, gvkey, cusip
FROM funda
WHERE tic IN ('QAAAAA', 'QAALSP', 'QAAXLE', 'QABJDT', 'QABUWI', 'Q''ZZ')

SELECT gvkey, datadate, iid, tic, conm, assets, liabilities, prccm, cshoq
FROM funda JOIN secm USING (gvkey, datadate)
WHERE (indfmt, consol, datafmt) = ('INDL', 'C', 'STD')

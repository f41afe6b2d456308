SELECT gvkey, iid, datadate, prccm FROM secm

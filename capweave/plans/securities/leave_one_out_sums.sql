SELECT permno, date, permco, vol,
    sum(vol) OVER (PARTITION BY permco, date) - vol AS issuer_others_vol,
    sum(vol) OVER (PARTITION BY date) - vol AS market_others_vol
FROM msf

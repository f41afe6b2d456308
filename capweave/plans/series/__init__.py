"""Price and return series: lags, compounding, smoothing and reshaping."""

"""Statistical models. Spark aggregates the data; only a few coefficients are collected."""

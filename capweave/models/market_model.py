"""Per-security correlation and regression against market returns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capweave.functions import stats
from capweave.operators.joins import broadcast_by_date

MIN_OBSERVATIONS = 3


def compute_market_correlations(
    returns: DataFrame, index: DataFrame, market: str = "vwretd"
) -> DataFrame:
    """Compute ``n_pairs`` and the ``correlation`` with the index return for each security."""
    joined = returns.join(
        broadcast_by_date(index.select("date", market)), "date", "left"
    )
    return joined.groupBy("permno").agg(
        stats.pair_count("ret", market).alias("n_pairs"),
        stats.correlation("ret", market).alias("correlation"),
    )


def fit_market_models(
    returns: DataFrame, index: DataFrame, market: str = "vwretd"
) -> DataFrame:
    """Fit an OLS regression of each security's return on the index return, with fit statistics.

    Securities are excluded if they have too few observations, or a constant index return over them.
    """
    joined = returns.join(broadcast_by_date(index.select("date", market)), "date")
    moments = (
        joined.dropna(subset=["ret", market])
        .groupBy("permno")
        .agg(
            F.count("*").alias("n_obs"),
            F.regr_intercept("ret", market).alias("alpha"),
            F.regr_slope("ret", market).alias("beta"),
            F.regr_syy("ret", market).alias("variation"),
            F.regr_sxy("ret", market).alias("covariation"),
            stats.has_multiple_values("ret").alias("return_varies"),
            stats.has_multiple_values(market).alias("market_varies"),
        )
    )
    valid_fits = moments.filter(f"n_obs >= {MIN_OBSERVATIONS} AND market_varies")
    residual_sum_sq = "greatest(variation - beta * covariation, 0)"
    return valid_fits.selectExpr(
        "permno",
        "n_obs",
        "alpha",
        "beta",
        f"sqrt({residual_sum_sq} / (n_obs - 2)) AS residual_std",
        f"IF(return_varies, 1 - try_divide({residual_sum_sq}, variation), NULL) AS r_squared",
    )

"""Tracking metrics and acceptance thresholds for rebuilt indices against the official ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capweave.functions import stats
from capweave.functions.columns import record, explode_structs
from capweave.functions.series import growth, is_first, series_window
from capweave.operators.timeseries import last_non_null
from capweave.sources.tables import literal_table

DAYS_PER_YEAR = 365.25
MARKET_SERIES = ("vwretd", "vwretx", "ewretd", "ewretx")

# Acceptance thresholds for the market series. Returns with dividends are checked on mean absolute
# error, and returns without dividends on maximum absolute error.
MIN_SAME_SIGN_SHARE = 0.95
MAX_COUNT_GAP = 0.3
MIN_MARKET_CORRELATION = 0.996
MARKET_LIMITS = {
    "series": MARKET_SERIES,
    "drift_limit": (0.07, 0.07, 0.25, 0.25),
    "mean_gap_limit": (0.003, None, 0.02, None),
    "max_gap_limit": (None, 0.02, None, 0.03),
}

# Acceptance thresholds for the two reconstructions of the headline index.
METHOD_LIMITS = {
    "method": ("a", "b"),
    "correlation_limit": (0.992116, 0.9987),
    "mean_gap_limit": (0.0012, 0.00025),
}


def market_tracking(comparison: DataFrame, years: float) -> DataFrame:
    """Compare each market series with its rebuilt ``_manual`` column over a period of ``years``."""
    series_pairs = explode_structs(
        record(series=F.lit(name), official=name, rebuilt=f"{name}_manual")
        for name in MARKET_SERIES
    )
    window = series_window("series")
    paired_df = comparison.select(
        "date", "totcnt", "totcnt_manual", series_pairs
    ).withColumn("drift", F.abs(growth("official", window) - growth("rebuilt", window)))
    metrics_df = paired_df.groupBy("series").agg(
        F.expr("count(*) AS n_dates"),
        F.expr("avg(abs(official - rebuilt)) AS mean_abs_gap"),
        F.expr("max(abs(official - rebuilt)) AS max_abs_gap"),
        F.expr("count_if(official * rebuilt > 0) / count(*) AS same_sign_share"),
        F.try_divide(F.max("drift"), F.lit(years)).alias("drift_per_year"),
        stats.correlation("official", "rebuilt").alias("correlation"),
        F.expr(
            "max(try_divide(abs(totcnt - totcnt_manual), totcnt_manual)) AS max_count_gap"
        ),
    )
    checks = (
        f"same_sign_share > {MIN_SAME_SIGN_SHARE}D",
        f"max_count_gap < {MAX_COUNT_GAP}D",
        f"correlation > {MIN_MARKET_CORRELATION}D",
        "drift_per_year < drift_limit",
        "mean_abs_gap < mean_gap_limit OR max_abs_gap < max_gap_limit",
    )
    n_passed = " + ".join(f"IF({check}, 1, 0)" for check in checks)
    joined_df = literal_table(comparison.sparkSession, **MARKET_LIMITS).join(
        metrics_df, "series", "left"
    )
    return joined_df.fillna(0, "n_dates").selectExpr(
        *metrics_df.columns,
        f"{n_passed} AS limits_met",
        f"{n_passed} = {len(checks)} AS passed",
    )


def level_tracking(approximations: DataFrame) -> DataFrame:
    """Compute cumulative growth and level tracking metrics for the official index and each method.

    All three are rebased to 1 on the first date, whose return is excluded. ``peak_growth_per_year``
    is peak growth divided by the length of the series in years. Drift is the ratio of a method's
    growth to the official growth, minus 1, over the months in which both have a return.
    """
    ret_cols = {"official": "sprtrn", "a": "ret_approx_a", "b": "ret_approx_b"}
    series = explode_structs(
        record(series=F.lit(name), ret=ret) for name, ret in ret_cols.items()
    )
    window = series_window("series")
    returns_df = approximations.select("date", "spindx", "sprtrn", series).withColumns(
        {
            name: F.when(is_first(window), 0.0).otherwise(F.col(name))
            for name in ("ret", "sprtrn")
        }
    )
    excess_return = F.expr("try_divide(ret - sprtrn, 1 + sprtrn)")
    growth_df = returns_df.withColumns(
        {"growth": growth("ret", window), "drift": growth(excess_return, window) - 1}
    )
    years = F.datediff(F.max("date"), F.min("date")) / DAYS_PER_YEAR
    return growth_df.groupBy("series").agg(
        last_non_null("growth", "date").alias("final_growth"),
        F.max("growth").alias("peak_growth"),
        F.try_divide(F.max("growth"), years).alias("peak_growth_per_year"),
        stats.correlation("growth", "spindx").alias("level_correlation"),
        last_non_null("drift", "date").alias("final_drift"),
        F.max(F.abs("drift")).alias("max_abs_drift"),
    )


def method_tracking(approximations: DataFrame) -> DataFrame:
    """Report each reconstruction method's coverage and compare its returns to the official ones."""
    methods = explode_structs(
        record(method=F.lit(name), ret=f"ret_approx_{name}")
        for name in METHOD_LIMITS["method"]
    )
    returns_df = approximations.select("date", "n_constituents", "sprtrn", methods)
    metrics_df = returns_df.groupBy("method").agg(
        F.expr("count(*) AS n_dates"),
        F.expr("min(date) AS first_date"),
        F.expr("max(date) AS last_date"),
        F.expr("min(n_constituents) AS min_constituents"),
        F.expr("max(n_constituents) AS max_constituents"),
        F.expr("avg(ret) AS mean_return"),
        F.expr("avg(sprtrn) AS benchmark_mean"),
        F.expr("abs(avg(ret) - avg(sprtrn)) AS mean_gap"),
        stats.correlation("ret", "sprtrn").alias("correlation"),
    )
    limits_df = literal_table(approximations.sparkSession, **METHOD_LIMITS)
    return (
        limits_df.join(metrics_df, "method", "left")
        .fillna(0, "n_dates")
        .selectExpr(
            *metrics_df.columns,
            "(correlation >= correlation_limit) IS TRUE AS correlation_ok",
            "(mean_gap < mean_gap_limit) IS TRUE AS mean_ok",
        )
    )

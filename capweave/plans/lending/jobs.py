"""Jobs that analyse secured loan rates and volumes, using the loan amount as the weight."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from capweave.functions import dates, stats
from capweave.functions.columns import record, explode_structs
from capweave.operators import quantiles, timeseries, weighted
from capweave.operators.group_functions import (
    GroupSummary,
    RowTransform,
    summarise_groups,
    transform_groups,
)
from capweave.operators.moments import standard_scores, weighted_moments
from capweave.operators.quantiles import QuantileSpec
from capweave.securities import collateral
from capweave.securities.collateral import AMOUNT_COLUMN
from capweave.sources.tables import read_source, read_table

FREQUENCIES = {
    "hour": "h",
    "day": "D",
    "week": "W",
    "month": "ME",
    "quarter": "QE",
    "year": "YE",
}
RATE_SHAPE = weighted_moments("rate", AMOUNT_COLUMN)
RATE_SCORES = standard_scores("rate")


def overall_weighted_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the strict and complete-case weighted mean rates across all trades.

    One row. The strict mean is null if any rate or amount is missing, which flags incomplete data.
    """
    return _load_trades(spark, source_dir).agg(
        F.count("*").alias("n_rows"),
        stats.pair_count("rate", AMOUNT_COLUMN).alias("n_complete"),
        stats.strict_weighted_mean("rate", AMOUNT_COLUMN).alias("strict_mean"),
        stats.weighted_mean("rate", AMOUNT_COLUMN).alias("complete_mean"),
    )


def grouped_weighted_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the weighted mean rate for each business day and trade direction.

    ``n_used`` counts the trades that have both a rate and an amount.
    """
    group_keys = ["bus_dt", "trade_direction"]
    return weighted.weighted_means(
        _load_trades(spark, source_dir),
        "rate",
        AMOUNT_COLUMN,
        group_keys,
        "weighted_rate",
    )


def grouped_weighted_std(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the weighted sample and population standard deviations of rates by collateral.

    One row per collateral. Trades with negative amounts are excluded.
    """
    ddof = {"std_sample": 1, "std_population": 0}
    return weighted.weighted_deviations(
        _load_trades(spark, source_dir), "rate", AMOUNT_COLUMN, ["cusip"], ddof
    )


def overall_weighted_quantiles(
    spark: SparkSession,
    source_dir: str,
    percents: Sequence[int] = (0, 1, 5, 25, 50, 75, 95, 99, 100),
) -> DataFrame:
    """Compute exact weighted rate percentiles across all trades, in the default and old styles.

    One row per percentile. See ``operators.quantiles.QuantileSpec`` for the two definitions.
    """
    specs = {f"new_{p}": QuantileSpec(p / 100) for p in percents}
    specs |= {f"old_{p}": QuantileSpec(p / 100, old_style=True) for p in percents}
    wide_quantiles = quantiles.weighted_quantiles(
        _load_trades(spark, source_dir), "rate", AMOUNT_COLUMN, specs
    )
    return wide_quantiles.select(
        explode_structs(
            record(
                percent=F.lit(p),
                rate_quantile=f"new_{p}",
                rate_quantile_old_style=f"old_{p}",
            )
            for p in percents
        )
    )


def approx_weighted_quantiles(
    spark: SparkSession,
    source_dir: str,
    percents: Sequence[int] = (1, 25, 50, 75, 99),
    error: float = 0.0025,
) -> DataFrame:
    """Estimate weighted rate percentiles per loan tenor without sorting.

    One row per tenor and percentile. ``error`` bounds the rank error, as a fraction of the tenor's
    total amount.
    """
    probabilities = [percent / 100 for percent in percents]
    estimates = quantiles.approx_weighted_quantiles(
        _load_trades(spark, source_dir),
        "rate",
        AMOUNT_COLUMN,
        probabilities,
        ["bus_tenor_bin"],
        error,
    )
    return estimates.selectExpr(
        "bus_tenor_bin",
        "int(rint(quantile * 100)) AS percent",
        "n_used",
        "estimate AS approx_rate",
    )


def rate_quantile_bands(
    spark: SparkSession,
    source_dir: str,
    band: tuple[float, float] = (0.25, 0.75),
    window: int = 5,
    min_count: int | None = None,
    scale: float = 100.0,
) -> DataFrame:
    """Compute the smoothed daily weighted median rate and quantile band, in basis points.

    One row per business day. Quantiles are robust to outliers that would distort a daily mean.
    """
    return quantiles.quantile_bands(
        _load_trades(spark, source_dir),
        "rate",
        AMOUNT_COLUMN,
        "bus_dt",
        band,
        window,
        min_count,
        scale,
    )


def resample_last(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resample trades to each collateral's last rate per hour, day, week, month, quarter and year.

    One row per frequency, collateral and period with a non-null rate. Hours are labelled by their
    start time and longer periods by their last day.
    """
    closing_rates = timeseries.resample_last_nested(
        _load_trades(spark, source_dir),
        "rate",
        ["cusip"],
        FREQUENCIES,
        "trade_ts",
        ["trade_id"],
    )
    return closing_rates.selectExpr(
        "frequency", "cusip", "period_label", "rate AS last_rate"
    )


def lag_business_day(spark: SparkSession, source_dir: str, lags: int = 5) -> DataFrame:
    """Return each collateral's closing rate and its rate exactly ``lags`` business days earlier.

    One row per collateral and day with either rate. Weekend trades roll back to the previous Friday.
    """
    return collateral.closing_rates_with_lag(_load_trades(spark, source_dir), lags)


def running_collateral_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute a running total of the amount lent against each collateral.

    One row per deduplicated trade with a CUSIP. Timestamp ties are broken by ``trade_id``.
    """
    return collateral.running_volume(_load_trades(spark, source_dir))


def collateral_to_securities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join collateral to listed securities and sum the amount lent per security-month.

    One row per matched price row. ``share_of_cap`` is the fraction of market cap pledged.
    """
    prices = read_source(spark, source_dir, "msf")
    return collateral.lending_per_security(_load_trades(spark, source_dir), prices)


def calendar_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive the month end, quarter boundaries and rebalance flag for each trade.

    Loan rates move around period ends, so most rate analyses start from these columns.
    """
    return _load_trades(spark, source_dir).select(
        "trade_id",
        dates.month_end("trade_ts").alias("month_end"),
        dates.quarter_end("trade_ts").alias("quarter_end"),
        dates.previous_quarter_end("trade_ts").alias("previous_quarter_end"),
        dates.next_quarter_start("trade_ts").alias("next_quarter_start"),
        dates.is_rebalance_month("trade_ts").alias("is_rebalance_month"),
    )


def user_group_function(
    spark: SparkSession,
    source_dir: str,
    table: str = "repo_trades",
    by: Sequence[str] = ("cusip",),
    summary: GroupSummary = RATE_SHAPE,
    transform: RowTransform = RATE_SCORES,
    columns: Sequence[str] = ("trade_id", "cusip", "rate"),
) -> DataFrame:
    """Apply a user-defined aggregation to each group and use the result to transform its rows.

    Returns every input row, with ``columns`` and the transform's output columns. By default, each
    loan's rate is standardised against the amount-weighted rates of all loans with the same
    collateral, which helps detect mispriced trades and data entry errors.
    """
    input_columns = dict.fromkeys([*columns, *by, *summary.columns, *transform.columns])
    df = read_table(spark, source_dir, table).select(*input_columns)
    output_columns = dict.fromkeys(
        [*columns, *StructType.fromDDL(transform.returns).names]
    )
    return transform_groups(df, by, summary, transform).select(*output_columns)


def user_group_summaries(
    spark: SparkSession,
    source_dir: str,
    table: str = "repo_trades",
    by: Sequence[str] = ("cusip",),
    summary: GroupSummary = RATE_SHAPE,
) -> DataFrame:
    """Apply a user-defined aggregation, returning one row per group.

    Defaults to the amount-weighted mean, standard deviation and skewness of rates by collateral.
    """
    return summarise_groups(read_table(spark, source_dir, table), by, summary)


def _load_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "repo_trades")

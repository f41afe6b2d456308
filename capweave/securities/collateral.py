"""Secured loan metrics by collateral. The data can be heavily skewed towards a single security."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capweave.functions import caps, stats
from capweave.functions.dates import month_end, month_start
from capweave.functions.identifiers import cusip9
from capweave.operators.ordering import with_running_totals
from capweave.operators.timeseries import resample_last, with_calendar_lag
from capweave.sources.scratch import materialize

AMOUNT_COLUMN = "start_leg_amount"


def deduplicate_trades(trades: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``trade_id`` and the given columns, and drop duplicates.

    Assumes that rows with the same ``trade_id`` are exact duplicates.
    """
    return trades.select("trade_id", *columns).distinct()


def lending_aggregates() -> list[Column]:
    """Return the ``n_trades``, ``total_amount`` and ``weighted_rate`` aggregate expressions."""
    return [
        F.count("*").alias("n_trades"),
        stats.total(AMOUNT_COLUMN).alias("total_amount"),
        stats.weighted_mean("rate", AMOUNT_COLUMN).alias("weighted_rate"),
    ]


def running_volume(trades: DataFrame) -> DataFrame:
    """Compute the running total lent per collateral. Trades with a null amount get a null total."""
    deduped = deduplicate_trades(
        trades.dropna(subset="cusip"), ["cusip", "trade_ts", AMOUNT_COLUMN]
    )
    with_totals = with_running_totals(
        materialize(deduped),
        ["cusip"],
        ["trade_ts", "trade_id"],
        running={"lent": AMOUNT_COLUMN},
    )
    running_total = F.when(F.col(AMOUNT_COLUMN).isNotNull(), F.col("lent"))
    return with_totals.select(
        "trade_id", "cusip", "trade_ts", running_total.alias("running_amount")
    )


def closing_rates_with_lag(trades: DataFrame, lags: int) -> DataFrame:
    """Return each collateral's daily closing rate and the rate ``lags`` business days earlier."""
    valid_trades = trades.dropna(subset=["cusip", "rate"])
    closing_rates = resample_last(
        valid_trades, ["rate"], ["cusip"], "B", "trade_ts", ["trade_id"]
    )
    renames = {"trade_ts": "business_day", "rate": "close_rate"}
    lagged = with_calendar_lag(
        closing_rates.withColumnsRenamed(renames),
        "close_rate",
        ["cusip"],
        "B",
        date="business_day",
        lags=lags,
        prefix="l",
        span=trades.withColumnsRenamed(renames),
    )
    return lagged.drop("added")


def lending_per_security(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Join monthly lending aggregates to the price rows of securities used as collateral.

    Trades are pre-aggregated by CUSIP and month, so a hot key contributes one row per month to the
    join. The aggregates are materialized so that Spark's skew join can split a CUSIP shared by many
    price rows. Prices are filtered to the range of months with trades.
    """
    deduped = deduplicate_trades(
        trades.dropna(subset="cusip"), ["cusip", "trade_ts", "rate", AMOUNT_COLUMN]
    )
    monthly = deduped.groupBy(
        F.col("cusip").alias("cusip9"), month_start("trade_ts").alias("month")
    )
    lending = materialize(monthly.agg(*lending_aggregates()))

    first_day = lending.agg(F.min("month")).scalar()
    last_day = lending.agg(month_end(F.max("month"))).scalar()
    keyed_prices = prices.filter(
        F.col("date").between(first_day, last_day)
    ).withColumns({"cusip9": cusip9("cusip"), "month": month_start("date")})
    matched = keyed_prices.join(lending, ["cusip9", "month"])
    share_of_cap = F.try_divide("total_amount", caps.plain_cap() * caps.SHARES_PER_UNIT)
    return matched.select(
        "permno",
        "date",
        "cusip9",
        "n_trades",
        "total_amount",
        "weighted_rate",
        share_of_cap.alias("share_of_cap"),
    )

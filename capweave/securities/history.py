"""Store the panel and index membership bucketed by security, and derive lag and lead columns."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capweave.functions.periods import period_ordinal
from capweave.functions.series import series_window
from capweave.indices.membership import END, START, with_membership_periods
from capweave.operators.timeseries import value_periods_ago
from capweave.sources.bucketed import BucketedStore

MONTHS_PER_YEAR = 12


class SecurityTables(NamedTuple):
    """The panel and membership intervals. Both share the same bucketing when read from a store."""

    panel: DataFrame
    membership: DataFrame


def store_by_security(
    store: BucketedStore, tables: SecurityTables, num_buckets: int
) -> None:
    """Write both tables bucketed by security and sorted by date."""
    sort_columns = {"panel": ["date"], "membership": [START, END]}
    store.replace(tables._asdict(), "permno", sort_columns, num_buckets)


def load_by_security(
    store: BucketedStore, version: int | None = None
) -> SecurityTables:
    """Read the bucketed tables, which need no shuffle for lags and joins by security."""
    return SecurityTables(**store.read(version))


def build_security_histories(panel: DataFrame, membership: DataFrame) -> DataFrame:
    """Return each panel row's ``ret`` and ``market_cap`` with lag, lead and trailing columns.

    Each month uses its latest non-null value, and missing months are never filled.
    ``l1_market_cap`` is the previous month's cap and ``next_ret`` is the next month's return.
    ``past_year_return`` compounds the preceding twelve months and is null if any is missing.
    ``previous_date`` is the date of the security's preceding row, regardless of gaps.
    ``is_member`` flags membership of any index.
    """
    month_window = Window.partitionBy("permno").orderBy("_month")
    past_year_window = month_window.rangeBetween(-MONTHS_PER_YEAR, -1)
    last_return_date = F.max(F.when(F.isnotnull("ret"), F.col("date"))).over(
        month_window.rangeBetween(0, 0)
    )
    enriched = (
        with_membership_periods(
            panel.select("permno", "date", "ret", "market_cap"), membership
        )
        .withColumn("previous_date", F.lag("date").over(series_window("permno")))
        .withColumn("_month", period_ordinal("date", "ME"))
        .withColumn(
            "_growth", F.when(F.col("date") == last_return_date, 1 + F.col("ret"))
        )
    )
    has_full_year = F.count("_growth").over(past_year_window) == MONTHS_PER_YEAR
    return enriched.select(
        "permno",
        "date",
        "ret",
        "market_cap",
        "previous_date",
        value_periods_ago("market_cap", ["permno"], "_month").alias("l1_market_cap"),
        value_periods_ago("ret", ["permno"], "_month", lags=-1).alias("next_ret"),
        F.when(has_full_year, F.product("_growth").over(past_year_window) - 1).alias(
            "past_year_return"
        ),
        F.isnotnull(START).alias("is_member"),
    )

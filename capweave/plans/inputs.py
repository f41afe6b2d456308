"""Default date ranges and input loaders shared across jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from capweave.functions.dates import DateLike, in_date_range
from capweave.indices.membership import may_be_member, parse_bounds
from capweave.securities.panel import (
    ELIGIBLE_SHARE_CODES,
    build_panel,
    filter_with_lookback,
)
from capweave.sources.tables import read_source

# Date range of the panel and benchmark extracts, and start date of the rebuilt headline index.
EXTRACT_START = dt.date(1965, 1, 29)
EXTRACT_END = dt.date(2022, 12, 31)
INDEX_START = dt.date(1990, 1, 31)


def load_panel_sources(
    spark: SparkSession,
    source_dir: str,
    start: DateLike = EXTRACT_START,
    end: DateLike = EXTRACT_END,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load prices (for the date range plus a one-month lookback), name history and delistings."""
    return (
        filter_with_lookback(read_source(spark, source_dir, "msf"), start, end),
        read_source(spark, source_dir, "msenames"),
        read_source(spark, source_dir, "msedelist"),
    )


def panel(
    spark: SparkSession,
    source_dir: str,
    start: DateLike = EXTRACT_START,
    end: DateLike = EXTRACT_END,
    share_codes: Sequence[int] | None = ELIGIBLE_SHARE_CODES,
) -> DataFrame:
    """Build the security panel lazily, so jobs benefit from column pruning and filter pushdown."""
    return build_panel(*load_panel_sources(spark, source_dir, start, end), share_codes)


def load_panel_by_security(
    spark: SparkSession,
    source_dir: str,
    start: DateLike = EXTRACT_START,
    end: DateLike = EXTRACT_END,
) -> DataFrame:
    """Load the panel with sort-merge joins, for jobs that already shuffle prices by security.

    The joins to names and delistings reuse that shuffle. Broadcasting them would not avoid it,
    and would use memory that grows with the number of securities.
    """
    prices, names, delistings = load_panel_sources(spark, source_dir, start, end)
    return build_panel(prices, names.hint("merge"), delistings.hint("merge"))


def load_benchmark(
    spark: SparkSession,
    source_dir: str,
    start: DateLike = EXTRACT_START,
    end: DateLike = EXTRACT_END,
) -> DataFrame:
    """Load the official index series for the date range."""
    return read_source(spark, source_dir, "msix").filter(
        in_date_range("caldt", start, end)
    )


def membership(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all membership spells, with their bounds parsed as dates."""
    return parse_bounds(read_source(spark, source_dir, "membership"))


def load_index_inputs(
    spark: SparkSession,
    source_dir: str,
    start: DateLike = INDEX_START,
    end: DateLike = EXTRACT_END,
) -> tuple[DataFrame, DataFrame]:
    """Load the panel for the date range, excluding the lookback, and the membership spells."""
    filtered_panel = panel(spark, source_dir, start, end).filter(
        in_date_range("date", start, None)
    )
    return filtered_panel, membership(spark, source_dir)


def load_member_inputs(
    spark: SparkSession,
    source_dir: str,
    start: DateLike = INDEX_START,
    end: DateLike = EXTRACT_END,
) -> tuple[DataFrame, DataFrame]:
    """Load inputs like ``load_index_inputs``, but filter out most non-member rows at scan time."""
    prices, names, delistings = load_panel_sources(spark, source_dir, start, end)
    spells = membership(spark, source_dir)
    candidate_prices = prices.filter(
        in_date_range("date", start, None) & may_be_member(spells, start, end)
    )
    return build_panel(candidate_prices, names, delistings), spells

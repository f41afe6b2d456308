"""Equi-join helpers for time series and panel data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from capweave.functions.columns import all_of
from capweave.operators.tuning import BROADCAST_ROWS


def broadcast_by_date(df: DataFrame, date: str = "date") -> DataFrame:
    """Add a broadcast hint to a DataFrame with at most one row per ``date``.

    Its size is bounded at 36,525 rows per century, however many securities or trades there are.
    The bound only holds for ``DateType``, so other types are left to Spark's broadcast threshold.
    """
    is_date = isinstance(df.schema[date].dataType, DateType)
    return F.broadcast(df) if is_date else df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its row count is within ``BROADCAST_ROWS``.

    A larger one falls back to a shuffle join, where Spark splits skewed keys. The count runs
    eagerly, so the input should be materialized.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS.of(df.sparkSession) else df


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality, keeping the left side's join key columns."""
    renames = {name: f"_right_{name}" for name in on}
    keys_match = all_of(
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in renames.items()
    )
    return left.join(right.withColumnsRenamed(renames), keys_match, how).drop(
        *renames.values()
    )


def align_series(
    left: DataFrame,
    right: DataFrame,
    on: str = "date",
    suffix: str = "_manual",
    how: str = "inner",
) -> DataFrame:
    """Join two DataFrames, adding ``suffix`` only to right-side columns with conflicting names."""
    left_cols = set(left.columns) - {on}
    renames = {name: name + suffix for name in right.columns if name in left_cols}
    return left.join(right.withColumnsRenamed(renames), on, how)


def align_outer(series: Sequence[DataFrame], on: str = "date") -> DataFrame:
    """Align series on every date where at least one has a non-null value.

    Each series must have one row per date and unique value column names. A union followed by a
    group-by takes one shuffle, whereas chained full outer joins take one per series.
    """
    unioned = union_by_name(series, fill_missing=True)
    value_cols = [name for name in unioned.columns if name != on]
    merged = unioned.groupBy(on).agg(*(F.max(name).alias(name) for name in value_cols))
    return merged.dropna(how="all", subset=value_cols)


def union_by_name(dfs: Sequence[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=fill_missing), dfs
    )

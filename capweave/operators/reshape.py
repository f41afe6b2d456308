"""Reorder and deduplicate columns, and pivot between long and wide formats."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capweave.functions.columns import ColumnOrName, as_column, quoted
from capweave.operators.timeseries import last_non_null
from capweave.sources.schemas import require_columns
from capweave.sources.scratch import materialize

MAX_PIVOT_COLUMNS = 10_000


def move_column(df: DataFrame, column: str, position: int = 0) -> DataFrame:
    """Move a column to the given zero-based position."""
    other_cols = [name for name in df.columns if name != column]
    return df.select(
        *map(quoted, [*other_cols[:position], column, *other_cols[position:]])
    )


def move_to_front(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Move ``columns`` to the front in the given order, preserving the order of the rest."""
    require_columns(df, columns, "the table")
    other_cols = (name for name in df.columns if name not in columns)
    return df.select(*map(quoted, [*columns, *other_cols]))


def drop_duplicate_columns(df: DataFrame) -> DataFrame:
    """Keep the first column of each duplicated name, such as after a ``SELECT *`` over a join.

    Matching is case-insensitive, as in Spark. Column names may contain any characters.
    """
    renamed_df = rename_duplicate_columns(df)
    first_occurrences = (
        new for old, new in zip(df.columns, renamed_df.columns) if old == new
    )
    return renamed_df.select(*map(quoted, first_occurrences))


def rename_duplicate_columns(df: DataFrame) -> DataFrame:
    """Make duplicate column names unique with the first unused suffix of ``_2``, ``_3``, ..."""
    existing = {name.lower() for name in df.columns}
    seen = set()
    names = []
    for name in df.columns:
        if name.lower() in seen:
            name = next(
                new
                for n in count(2)
                if (new := f"{name}_{n}").lower() not in existing | seen
            )
        seen.add(name.lower())
        names.append(name)
    return df.toDF(*names)


def pivot_wide(
    df: DataFrame,
    index: Sequence[ColumnOrName],
    key: ColumnOrName,
    value: str,
    columns: Mapping[Any, str],
    latest_by: str | None = None,
) -> DataFrame:
    """Pivot to one row per ``index``, with a column for each key listed in ``columns``.

    Duplicate rows for an index and key fail the job, unless ``latest_by`` names an ordering column,
    in which case the latest non-null value is used.
    """
    aggs = []
    for key_value, name in columns.items():
        matches_key = as_column(key) == F.lit(key_value)
        candidate = F.when(matches_key, F.col(value))
        if latest_by is None:
            duplicate_error = F.raise_error(
                f"several rows for one cell of column {name}"
            )
            agg_expr = F.when(F.count_if(matches_key) > 1, duplicate_error).otherwise(
                F.max(candidate)
            )
        else:
            agg_expr = last_non_null(candidate, latest_by)
        aggs.append(agg_expr.alias(name))
    return df.groupBy(*index).agg(*aggs)


def pivot_dynamic(
    df: DataFrame,
    index: Sequence[str],
    key: str,
    agg_expr: Column,
    max_columns: int = MAX_PIVOT_COLUMNS,
) -> DataFrame:
    """Pivot to one row per ``index``, with a column named after each distinct key, in key order.

    ``agg_expr`` is the aggregate for each cell, and cells without rows are null. Rows with a null
    key are dropped. The input is scanned once, and the keys are collected from the aggregated
    result. Raises ``ValueError`` if there are more than ``max_columns`` keys.
    """
    aggregated = materialize(
        df.dropna(subset=key).groupBy(*index, key).agg(agg_expr.alias("_cell"))
    )
    key_rows = (
        aggregated.select(key).distinct().orderBy(key).limit(max_columns + 1).collect()
    )
    if len(key_rows) > max_columns:
        raise ValueError(
            f"{key} has more than {max_columns} values; keep the table long"
        )
    if not key_rows:
        return aggregated.select(*index)
    return (
        aggregated.groupBy(*index)
        .pivot(key, [row[0] for row in key_rows])
        .agg(F.first("_cell"))
    )


def unpivot_long(
    df: DataFrame,
    ids: Sequence[str],
    columns: Sequence[str],
    variable: str = "variable",
    value: str = "value",
    as_type: str | None = None,
) -> DataFrame:
    """Unpivot to one row per input row and listed column, keeping null values."""
    value_cols = [
        F.col(name).cast(as_type).alias(name) if as_type else name for name in columns
    ]
    return df.unpivot(list(ids), value_cols, variable, value)

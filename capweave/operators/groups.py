"""Add group aggregates to each row, even when group sizes are heavily skewed.

Regular groups use a window, which takes one shuffle. Hot groups are detected up front, aggregated
map-side and broadcast, and their rows are salted to keep them spread across partitions.
A row with a null in its group key belongs to no group and gets nulls.

The input is read several times, so pass a plain table scan or a materialized DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from capweave.functions.bloom import might_match
from capweave.functions.columns import (
    ColumnOrName,
    all_not_null,
    as_column,
    alias_columns,
)
from capweave.operators.joins import broadcast_by_date
from capweave.operators.tuning import HOT_GROUP_ROWS
from capweave.sources.scratch import materialize

MAX_HOT_GROUPS = 100_000
SAMPLES_PER_HOT_GROUP = 50


def with_group_aggregates(
    df: DataFrame, by: Sequence[str], *stages: Mapping[str, Column]
) -> DataFrame:
    """Add plain aggregate expressions, such as ``F.sum("x")``, computed over each row's group.

    Each stage may reference columns added by earlier stages. All stages share one shuffle.
    """
    salted = _salt_hot_groups(df, by, stages)
    window = Window.partitionBy(*by, "_salt")
    for aggs in stages:
        salted = salted.withColumns(
            {name: _select_aggregate(name, aggs[name].over(window)) for name in aggs}
        )
    return salted.select(*df.columns, *(name for aggs in stages for name in aggs))


def with_date_aggregates(
    df: DataFrame, *stages: Mapping[str, Column], date: str = "date"
) -> DataFrame:
    """Add per-date aggregates with a broadcast join, so the input rows are not shuffled."""
    for aggs in stages:
        per_date = broadcast_by_date(df.groupBy(date).agg(*alias_columns(aggs)), date)
        df = df.join(per_date, date, "left").select(*df.columns, *aggs)
    return df


def with_sums_excluding_row(
    df: DataFrame, by: Sequence[str], amounts: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Add each amount's group sum excluding the current row; null amounts are treated as 0.

    Subtracting a row from its group total causes catastrophic cancellation if that row dominates
    the sum. To avoid this in groups of any size, the amounts with the largest magnitude are counted
    and only the smaller ones are summed.
    """
    max_aggs, sum_aggs, output_cols = {}, {}, {}
    for name, amount in amounts.items():
        max_abs, smaller, count = (
            f"_{prefix}_{name}" for prefix in ("peak", "smaller", "count")
        )
        value = F.coalesce(amount, F.lit(0))
        row_smaller = F.when(F.abs(value) < F.col(max_abs), value).otherwise(0)
        row_max_sign = (
            F.when(value == F.col(max_abs), 1)
            .when(value == -F.col(max_abs), -1)
            .otherwise(0)
        )
        max_aggs[max_abs] = F.max(F.abs(value))
        sum_aggs |= {smaller: F.sum(row_smaller), count: F.sum(row_max_sign)}
        output_cols[name] = (F.col(smaller) - row_smaller) + F.col(max_abs) * (
            F.col(count) - row_max_sign
        )
    if len(by) == 1 and isinstance(df.schema[by[0]].dataType, DateType):
        summed = with_date_aggregates(df, max_aggs, sum_aggs, date=by[0])
    else:
        summed = with_group_aggregates(df, by, max_aggs, sum_aggs)
    return summed.select(*df.columns, *alias_columns(output_cols))


def with_leave_one_out_sum(
    df: DataFrame,
    by: Sequence[str],
    value: ColumnOrName,
    name: str,
    mostly_alone: bool = False,
) -> DataFrame:
    """Add the group sum excluding the current row's value, or null where that value is null.

    Set ``mostly_alone`` for monthly data grouped by ID columns and then a date, where most groups
    have one row. Those rows skip the shuffle, at the cost of two extra scans. The result is the same.
    """
    if mostly_alone:
        maybe_shared = _might_share_group(df, by)
        # Non-finite values produce NaN, consistent with the grouped sums.
        singletons = df.filter(~maybe_shared).withColumn(
            name, F.when(all_not_null(by), F.abs(value) * 0)
        )
        summed = with_sums_excluding_row(
            df.filter(maybe_shared), by, {name: value}
        ).unionByName(singletons)
    else:
        summed = with_sums_excluding_row(df, by, {name: value})
    return summed.withColumn(name, F.when(as_column(value).isNotNull(), F.col(name)))


def _might_share_group(df: DataFrame, by: Sequence[str]) -> Column:
    """Match rows whose (ID, year) has multiple rows in any month, with a few false positives.

    Aggregating by ID and year shuffles one row instead of twelve monthly rows.
    """
    *ids, date = by
    monthly_counts = (F.count_if(F.month(date) == month) for month in range(1, 13))
    by_year = df.filter(all_not_null(by)).groupBy(*ids, F.year(date).alias("_year"))
    max_counts = by_year.agg(F.greatest(*monthly_counts).alias("_rows"))
    duplicate_keys = materialize(max_counts.filter("_rows > 1").drop("_rows"))
    return might_match(duplicate_keys, [*ids, F.year(date)], duplicate_keys.count())


def _salt_hot_groups(
    df: DataFrame, by: Sequence[str], stages: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Add ``_hot`` (precomputed hot group aggregates) and ``_salt`` (null for regular groups)."""
    hot_groups = _estimate_hot_keys(df, by)
    for aggs in stages:
        hot_rows = df.join(F.broadcast(hot_groups), list(by))
        hot_groups = hot_rows.groupBy(*hot_groups.columns).agg(*alias_columns(aggs))
    lookup = hot_groups.select(
        *by, F.struct(*hot_groups.columns[len(by) :]).alias("_hot")
    )
    is_regular = F.isnull("_hot") & all_not_null(by)
    # Salt by input partition ID: it splits even identical rows and is deterministic on retry.
    salt = F.when(~is_regular, F.spark_partition_id())
    return df.join(F.broadcast(lookup), list(by), "left").withColumn("_salt", salt)


def _estimate_hot_keys(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate the largest groups' keys from a sample. Errors affect performance, not results."""
    threshold = HOT_GROUP_ROWS.of(df.sparkSession)
    fraction = min(1.0, SAMPLES_PER_HOT_GROUP / threshold)
    counts = (
        df.select(*by)
        .sample(fraction, seed=0)
        .groupBy(*by)
        .agg(F.count("*").alias("_probes"))
    )
    hot_keys = counts.filter(F.col("_probes") >= fraction * threshold)
    return hot_keys.orderBy(F.desc("_probes")).limit(MAX_HOT_GROUPS).select(*by)


def _select_aggregate(name: str, windowed: Column) -> Column:
    return F.when(F.col("_salt").isNull(), windowed).otherwise(F.col("_hot")[name])

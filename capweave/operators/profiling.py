"""Data profiling: column statistics and frequency tables.

Rows are first counted per distinct value, so map-side aggregation absorbs skewed values.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capweave.operators.joins import union_by_name
from capweave.operators.ordering import nulls_last, with_ranks, with_running_totals
from capweave.operators.reshape import unpivot_long
from capweave.sources.scratch import materialize
from capweave.sources.tables import literal_table


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the data type and row, non-null and distinct counts for each column of each table."""
    fields = [
        (name, field) for name, df in tables.items() for field in df.schema.fields
    ]
    metadata_df = literal_table(
        next(iter(tables.values())).sparkSession,
        _column=range(len(fields)),
        table_name=[name for name, _ in fields],
        column_name=[field.name for _, field in fields],
        data_type=[field.dataType.simpleString() for _, field in fields],
    )
    # Count columns of the same type together, so that values are compared without casting.
    unpivoted_by_type = defaultdict(list)
    for table_name, df in tables.items():
        table_fields = {
            i: field for i, (source, field) in enumerate(fields) if source == table_name
        }
        for dtype in dict.fromkeys(field.dataType for field in table_fields.values()):
            columns = {
                i: field.name
                for i, field in table_fields.items()
                if field.dataType == dtype
            }
            stack_args = ", ".join(f"{i}L, `{name}`" for i, name in columns.items())
            unpivoted_by_type[dtype].append(
                df.selectExpr(
                    f"stack({len(columns)}, {stack_args}) AS (_column, value)"
                )
            )
    distinct_values = [
        union_by_name(dfs)
        .groupBy("_column", "value")
        .count()
        .selectExpr("_column", "count", "value IS NOT NULL AS filled")
        for dfs in unpivoted_by_type.values()
    ]
    counts = (
        union_by_name(distinct_values)
        .groupBy("_column")
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("sum(IF(filled, count, 0)) AS n_filled"),
            F.expr("count_if(filled) AS n_distinct"),
        )
    )
    return metadata_df.join(counts, "_column", "left").drop("_column").fillna(0)


def frequency_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows``, ``freq`` and ``cum_freq`` per column and ``value``, including null.

    Frequencies are percentages, accumulated in descending order of count, with ties broken by
    value and nulls last. Columns of mixed types are compared as strings.
    """
    counts = (
        _unpivot_values(df, columns)
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n_rows"))
    )
    cumulative = with_running_totals(
        materialize(counts),
        ["column_name"],
        [-F.col("n_rows"), *nulls_last("value")],
        running={"_through": "n_rows"},
        overall={"_total": "n_rows"},
    )
    return cumulative.selectExpr(
        *counts.columns,
        "100D * n_rows / _total AS freq",
        "100D * _through / _total AS cum_freq",
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], distinct: str | None = None
) -> DataFrame:
    """Return ``n_rows`` and ``count_rank`` (most frequent first) per column and non-null ``value``.

    If ``distinct`` names a column, also return its distinct count as ``n_distinct``.
    """
    if distinct is None:
        unpivoted = _unpivot_values(df, columns)
        extra_aggs = []
    else:
        unpivoted = _unpivot_values(
            df.withColumn("_counted", F.col(distinct)), columns, ids=["_counted"]
        )
        extra_aggs = [F.count_distinct("_counted").alias("n_distinct")]
    grouped = unpivoted.filter("value IS NOT NULL").groupBy("column_name", "value")
    counts = materialize(grouped.agg(F.count("*").alias("n_rows"), *extra_aggs))
    return with_ranks(counts, ["column_name"], [-F.col("n_rows")], "count_rank")


def _unpivot_values(
    df: DataFrame, columns: Sequence[str], ids: Sequence[str] = ()
) -> DataFrame:
    has_mixed_types = len({df.schema[name].dataType for name in columns}) > 1
    return unpivot_long(
        df, ids, columns, "column_name", as_type="string" if has_mixed_types else None
    )

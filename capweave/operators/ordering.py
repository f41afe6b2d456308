"""Running totals, row numbers and ranks over groups of any size.

A plain window processes each group in one task, and is used as long as no group is too large.
Otherwise the table is range-partitioned by group and sort key into blocks of roughly equal size,
and the window runs within each block. Only a group that spans a block boundary needs an offset:
the totals of its preceding blocks. Each block has at most two such groups, so the offsets are
small enough to broadcast, and the rows are still shuffled only once.

The input is read several times, so pass a plain table scan or a materialized DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from capweave.functions.columns import ColumnOrName, as_column, alias_columns, record
from capweave.functions.series import before, so_far, whole
from capweave.operators.joins import join_null_safe
from capweave.operators.tuning import MIN_BLOCK_ROWS, SHUFFLE_PARTITIONS
from capweave.sources.scratch import materialize

MAX_BLOCKS = 65_536
BLOCKS_PER_PARTITION = 4
ROWS_PER_LARGE_BLOCK = 5_000_000
SAMPLES_PER_BLOCK = 32
MIN_SAMPLES = 2_000
TIE_FRACTION_THRESHOLD = 0.02

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def nulls_last(column: ColumnOrName) -> list[Column]:
    """Return sort keys that order a column ascending with nulls last."""
    return [as_column(column).isNull(), as_column(column)]


def sort_rows(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort ascending by the given columns, with nulls last."""
    return df.orderBy(*map(F.asc_nulls_last, order))


def first_rows(
    df: DataFrame, order: Sequence[str], n: int, name: str = "place"
) -> DataFrame:
    """Return the first ``n`` rows of ``sort_rows``, numbered from 1, without a full sort."""
    return _top_n_rows(df, [F.asc_nulls_last(column) for column in order], n, name)


def last_rows(
    df: DataFrame, order: Sequence[str], n: int, name: str = "place"
) -> DataFrame:
    """Return the last ``n`` rows of ``sort_rows``, numbered from the end, without a full sort."""
    return _top_n_rows(df, [F.desc_nulls_first(column) for column in order], n, name)


def _top_n_rows(df: DataFrame, order: Sequence[Column], n: int, name: str) -> DataFrame:
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn(name, F.row_number().over(Window.orderBy(*order)))
    )


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    running: Mapping[str, ColumnOrName],
    overall: Mapping[str, ColumnOrName] | None = None,
    copies: str | None = None,
) -> DataFrame:
    """Add cumulative sums (``running``) and group totals (``overall``).

    Both map an output column name to the expression to sum; nulls count as 0. ``order`` takes
    plain values, sorted ascending with nulls first; negate a number to sort it descending.

    Tied rows are summed one at a time, but cannot be split across blocks. If there may be many
    duplicate rows, pass a new column name as ``copies``: duplicates may then be collapsed into one
    row, and the summed expressions can read the duplicate count from that column.
    """
    overall = overall or {}
    input_df = df.withColumn(copies, F.lit(1).cast("long")) if copies else df
    row_count, block_count = _estimate_block_count(df, by)
    if block_count == 1:
        return input_df.withColumns(
            _build_window_sums(
                Window.partitionBy(*by).orderBy(*order), running, overall
            )
        )

    partitioner = _RangePartitioner(df, by, order, row_count, block_count)
    offsets_df = _compute_block_offsets(
        partitioner.assign(partitioner.in_cut_groups(input_df)), by, running, overall
    )
    if copies and partitioner.many_ties:
        input_df = df.groupBy(*df.columns).agg(F.count("*").alias(copies))
    partitioned = partitioner.assign(input_df).repartitionById(block_count, "_block")
    block_window = Window.partitionBy("_block", *by).orderBy(*order)
    block_sums = partitioned.withColumns(
        _build_window_sums(block_window, running, overall)
    )

    joined = join_null_safe(
        block_sums, F.broadcast(offsets_df), ["_block", *by], "left"
    )
    offsets = F.col("_carried")
    totals = {
        name: F.coalesce(offsets[name], F.lit(0)) + F.col(name) for name in running
    }
    totals |= {name: F.coalesce(offsets[name], name) for name in overall}
    return joined.withColumns(totals).drop("_block", "_carried")


def with_row_numbers(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName], name: str = "place"
) -> DataFrame:
    """Number each group's rows from 1.

    Without grouping keys, each output partition holds consecutive row numbers, so sorting within
    partitions is enough to write files that are globally ordered by file name.
    """
    return with_running_totals(df, by, order, running={name: F.lit(1)})


def with_ranks(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName], name: str = "rank"
) -> DataFrame:
    """Add each row's rank: 1 plus the number of rows in its group that sort strictly earlier.

    Ties are aggregated before sorting, so even a heavily repeated sort key costs a single row.
    """
    keys = {f"_order_{i}": as_column(column) for i, column in enumerate(order)}
    keyed = df.withColumns(keys)
    tie_counts = materialize(keyed.groupBy(*by, *keys).agg(F.count("*").alias("_tied")))
    cumulative = with_running_totals(
        tie_counts, by, list(keys), running={"_through": "_tied"}
    )
    ranks = cumulative.select(*by, *keys, F.expr("_through - _tied + 1").alias(name))
    return join_null_safe(keyed, ranks, [*by, *keys], "inner").drop(*keys)


def _build_window_sums(
    window: WindowSpec,
    running: Mapping[str, ColumnOrName],
    overall: Mapping[str, ColumnOrName],
) -> dict[str, Column]:
    return {
        name: F.coalesce(F.sum(expr).over(frame), F.lit(0))
        for frame, exprs in ((so_far(window), running), (whole(window), overall))
        for name, expr in exprs.items()
    }


def _compute_block_offsets(
    df: DataFrame,
    by: Sequence[str],
    running: Mapping[str, ColumnOrName],
    overall: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Compute ``_carried`` per block and group: sums over preceding blocks, and group totals."""
    sums = {name: F.sum(expr) for name, expr in {**running, **overall}.items()}
    group_window = Window.partitionBy(*by).orderBy("_block")
    offsets = {name: F.sum(name).over(before(group_window)) for name in running}
    offsets |= {name: F.sum(name).over(whole(group_window)) for name in overall}
    block_totals = df.groupBy("_block", *by).agg(*alias_columns(sums))
    return block_totals.select("_block", *by, record(**offsets).alias("_carried"))


def _estimate_block_count(df: DataFrame, by: Sequence[str]) -> tuple[float, int]:
    """Return the row count, estimated from a sample, and a power-of-two block count.

    The block count is 1 if no group is larger than a block would be.
    """
    spark = df.sparkSession
    min_rows = MIN_BLOCK_ROWS.of(spark)
    fraction = min(1.0, SAMPLES_PER_BLOCK / min_rows)
    sizes = (
        df.sample(fraction, seed=0)
        .groupBy(*by)
        .agg((F.count("*") / fraction).alias("_rows"))
    )
    row_count, max_group_size = sizes.selectExpr(
        "coalesce(sum(_rows), 0)", "max(_rows)"
    ).first()
    target_blocks = max(
        BLOCKS_PER_PARTITION * SHUFFLE_PARTITIONS.of(spark),
        row_count / ROWS_PER_LARGE_BLOCK,
    )
    block_limit = int(min(target_blocks, row_count / min_rows, MAX_BLOCKS))
    if block_limit < 2:
        return row_count, 1
    block_count = 1 << (block_limit.bit_length() - 1)
    return row_count, block_count if max_group_size > row_count / block_count else 1


class _RangePartitioner:
    """Range-partitions a table by group and sort key into blocks of roughly equal size.

    Boundaries are computed from a bounded sample and embedded in the plan as literals. They affect
    only how balanced the blocks are, and block assignment is deterministic across task retries.
    """

    def __init__(
        self,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[ColumnOrName],
        size: float,
        count: int,
    ) -> None:
        self._by, self._count = by, count
        self._key = F.struct(
            *by, *alias_columns({f"_order_{i}": key for i, key in enumerate(order)})
        )
        self._keys = df.select(self._key.alias("key"))
        sample_size = max(MIN_SAMPLES, SAMPLES_PER_BLOCK * count)
        self._cuts, tie_fraction = self._probe(min(1.0, sample_size / size))
        # Duplicate boundaries mean that a single key has more rows than fit in a block.
        self.many_ties = tie_fraction > TIE_FRACTION_THRESHOLD or len(
            set(self._cuts)
        ) < len(self._cuts)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``_block`` by binary search over the boundaries, with one projection per step."""
        df = df.withColumns({"_key": self._key, "_block": F.lit(0)})
        stride = self._count
        while stride > 1:
            midpoints = self._constant(self._cuts[stride // 2 - 1 :: stride])
            upper_half = F.when(
                F.col("_key") >= F.get(midpoints, "_block"), 1
            ).otherwise(0)
            df = df.withColumn("_block", F.col("_block") * 2 + upper_half)
            stride //= 2
        return df.drop("_key")

    def in_cut_groups(self, df: DataFrame) -> DataFrame:
        """Filter to the groups that may span more than one block."""
        if not self._by:
            return df
        boundary_keys = df.sparkSession.tvf.inline(self._constant(self._cuts)).select(
            *self._by
        )
        return join_null_safe(df, F.broadcast(boundary_keys), self._by, "left_semi")

    def _probe(self, fraction: float) -> tuple[list[str], float]:
        """Sample the keys and return evenly spaced boundaries as JSON, and the fraction of ties."""
        sample = self._keys.sample(fraction, seed=0).selectExpr(
            "sort_array(collect_list(key)) AS p"
        )
        n = self._count
        boundaries = F.expr(
            f"transform(sequence(1L, {n - 1}), i -> p[int(i * size(p) div {n})])"
        )
        boundaries_json = F.transform(
            boundaries, lambda key: F.to_json(key, _LOSSLESS_JSON_OPTIONS)
        )
        tie_fraction = F.expr(
            "size(filter(p, (key, i) -> key = get(p, i - 1))) / size(p)"
        )
        return tuple(sample.select(boundaries_json, tie_fraction).first())

    def _constant(self, boundaries: Sequence[str]) -> Column:
        schema = ArrayType(self._keys.schema["key"].dataType)
        return F.from_json(
            F.lit(f"[{','.join(boundaries)}]"), schema, _LOSSLESS_JSON_OPTIONS
        )

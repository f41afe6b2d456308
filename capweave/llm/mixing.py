"""Sample documents from possibly overlapping sources to match target weights.

Document sizes are aggregated by pattern (the set of sources a document belongs to), and
``quotas.solve_min_cost_flow`` decides how much each pattern contributes to each source. A pattern's
documents are ordered by a seeded hash and repeated for each epoch, and each source is assigned a
contiguous segment of that sequence. Only the segment cutoffs are computed; applying them does not
shuffle the documents.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate, cycle
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from capweave.functions.columns import ColumnOrName, as_column
from capweave.llm import quotas
from capweave.llm.batches import temp_column_name
from capweave.llm.quotas import SourceCombination, Source
from capweave.sources.scratch import materialize, release

MAX_PATTERNS = 200_000

Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

_SEGMENT_SCHEMA = pa.struct(
    {
        "pattern": pa.list_(pa.string()),
        "source": pa.string(),
        "epoch": pa.int32(),
        "offset": pa.int64(),
    }
)
_REPORT_SCHEMA = pa.struct(
    {
        "source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "routed": pa.int64(),
    }
)


class MixResult(NamedTuple):
    """Result of ``mix_sources``.

    ``documents`` contains every input row with its number of ``copies`` and, in ``drawn_for``, the
    source each copy counts towards. ``sources`` contains each ``source`` with its ``source_size``,
    its ``target`` and the size actually allocated to it (``routed``).
    """

    documents: DataFrame
    sources: DataFrame

    def repeated(self) -> DataFrame:
        """Explode to one row per copy, with ``drawn_for`` set to that copy's source."""
        return self.documents.withColumn("drawn_for", F.explode("drawn_for"))


def cyclic_weights(*weights: float) -> Weights:
    """Assign ``weights`` round-robin to the sources, in code point order with nulls last."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    size: ColumnOrName,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    source: str = "source",
    doc_id: str = "doc_id",
) -> MixResult:
    """Sample a fraction ``share`` of the total ``size``, divided among the sources by weight.

    ``source`` holds a single nullable source or an array of sources. Documents are sampled whole,
    at most ``max_epochs`` times, so each allocation is accurate to within one document. Documents
    with a null or zero size, or an empty or null source array, are never sampled. Rows with the
    same id, size and sources are sampled identically. Existing ``copies`` and ``drawn_for`` columns
    are overwritten. Raises ``ValueError`` if there are more than ``MAX_PATTERNS`` distinct source
    sets. Empty input produces an empty mix.
    """
    spark = docs.sparkSession
    is_multi_source = isinstance(docs.schema[source].dataType, ArrayType)
    source_array = F.col(source) if is_multi_source else F.array(source)
    pattern = F.sort_array(F.array_distinct(source_array.cast("array<string>")))
    doc_size = F.greatest(as_column(size).cast("long"), F.lit(0))
    size_col = temp_column_name()
    draw_col = temp_column_name()
    sort_key = F.shiftright(F.xxhash64(F.lit(seed), doc_id, size_col), 1)
    keyed_docs = docs.withColumn(size_col, doc_size).withColumn(
        draw_col, F.when(F.col(size_col) > 0, sort_key)
    )
    doc_sizes = keyed_docs.select(pattern, size_col, draw_col).toDF(
        "pattern", "size", "draw"
    )
    doc_sizes = materialize(doc_sizes.filter(F.size("pattern") > 0))

    capacities, max_rows = _pattern_capacities(doc_sizes)
    source_sizes = quotas.compute_source_sizes(capacities)
    weights = weights(list(source_sizes)) if callable(weights) else weights
    total = round(share * sum(capacities.values()))
    targets = quotas.compute_capped_targets(source_sizes, weights, total, max_epochs)
    flows = quotas.solve_min_cost_flow(
        capacities, {name: round(targets[name]) for name in source_sizes}, max_epochs
    )
    cutoffs = materialize(
        _cuts(doc_sizes, _segment_boundaries(spark, flows, capacities), max_rows)
    )
    release(doc_sizes)

    allocated = dict.fromkeys(source_sizes, 0)
    for source_flows in flows.values():
        for name, flow in source_flows.items():
            allocated[name] += flow
    report = [
        (name, source_sizes[name], float(targets[name]), allocated[name])
        for name in source_sizes
    ]
    assigned = _assign_draws(keyed_docs, cutoffs, pattern, F.col(draw_col)).drop(
        size_col, draw_col
    )
    return MixResult(assigned, _table(spark, report, _REPORT_SCHEMA))


def _table(
    spark: SparkSession, rows: list[tuple], row_type: pa.StructType
) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_struct_array(pa.array(rows, row_type)))


def _pattern_capacities(
    doc_sizes: DataFrame,
) -> tuple[dict[SourceCombination, int], int]:
    """Return the total size of each pattern and the maximum row count of any pattern."""
    totals = doc_sizes.groupBy("pattern").agg(F.sum("size"), F.count("*"))
    rows = totals.limit(MAX_PATTERNS + 1).collect()
    if len(rows) > MAX_PATTERNS:
        raise ValueError(
            f"more than {MAX_PATTERNS} different sets of sources; group them first"
        )
    return {tuple(row[0]): row[1] for row in rows}, max(
        (row[2] for row in rows), default=1
    )


def _segment_boundaries(
    spark: SparkSession,
    flows: dict[SourceCombination, dict[Source, int]],
    capacities: dict[SourceCombination, int],
) -> DataFrame:
    """Return the ``epoch`` and ``offset`` at which each source's segment of a pattern ends."""
    boundaries = [
        (pattern, source, *divmod(end, capacities[pattern]))
        for pattern, source_flows in flows.items()
        for source, end in zip(source_flows, accumulate(source_flows.values()))
        if source_flows[source]
    ]
    return _table(spark, boundaries, _SEGMENT_SCHEMA)


def _cuts(doc_sizes: DataFrame, boundaries: DataFrame, max_rows: int) -> DataFrame:
    """Return the sorted ``cuts`` per ``pattern``: each segment's exclusive upper bound on ``draw``.

    Draws are aggregated into about sqrt(n) range buckets, and only buckets containing a cutoff are
    sorted, so no task processes more than about sqrt(n) rows of a skewed source. Each document is
    assigned to the segment that contains its midpoint.
    """
    bucketed = doc_sizes.withColumn(
        "range", F.shiftright("draw", 62 - max_rows.bit_length() // 2)
    )
    bucket_window = Window.partitionBy("pattern").orderBy("range")
    buckets = bucketed.groupBy("pattern", "range").agg(F.sum("size").alias("total"))
    buckets = buckets.withColumn(
        "before", F.sum("total").over(bucket_window) - F.col("total")
    )
    boundary_buckets = buckets.join(boundaries, "pattern").filter(
        "before <= offset AND offset < before + total"
    )

    segment_keys = ["pattern", "epoch", "offset", "source", "before"]
    draws = bucketed.join(materialize(boundary_buckets), ["pattern", "range"]).groupBy(
        *segment_keys, "draw"
    )
    draws = draws.agg(F.sum("size").alias("size"))
    cumulative_size = F.col("before") + F.sum("size").over(
        Window.partitionBy(*segment_keys).orderBy("draw")
    )
    flagged = draws.withColumn(
        "beyond", 2 * cumulative_size - F.col("size") >= 2 * F.col("offset")
    )
    cutoff_draw = F.coalesce(
        F.min(F.when(F.col("beyond"), F.col("draw"))), F.max("draw") + 1
    )
    segment_ends = flagged.groupBy(*segment_keys).agg(cutoff_draw.alias("draw"))
    cutoffs = F.sort_array(
        F.collect_list(F.struct("epoch", "offset", "draw", "source"))
    )
    return segment_ends.groupBy("pattern").agg(cutoffs.alias("cuts"))


def _assign_draws(
    docs: DataFrame, cutoffs: DataFrame, pattern: Column, draw: Column
) -> DataFrame:
    """Add ``drawn_for`` and ``copies``. Documents with a null draw belong to no segment."""
    key_col = temp_column_name()
    cutoffs_col = temp_column_name()

    def count_copies_before(cutoff: Column) -> Column:
        return F.coalesce(
            cutoff["epoch"] + (draw < cutoff["draw"]).cast("int"), F.lit(0)
        )

    def repeat_source(cutoff: Column, index: Column) -> Column:
        copies = count_copies_before(cutoff) - count_copies_before(
            F.get(cutoffs_col, index - 1)
        )
        return F.array_repeat(cutoff["source"], copies)

    # Safe to broadcast: one row per pattern, already checked against MAX_PATTERNS.
    joined = docs.join(
        F.broadcast(cutoffs.toDF(key_col, cutoffs_col)),
        pattern == F.col(key_col),
        "left",
    )
    drawn_for = F.coalesce(
        F.flatten(F.transform(cutoffs_col, repeat_source)), F.array()
    )
    assigned = joined.withColumn("drawn_for", drawn_for).withColumn(
        "copies", F.size("drawn_for")
    )
    return assigned.drop(key_col, cutoffs_col)

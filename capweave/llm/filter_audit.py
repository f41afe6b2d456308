"""Audit what each filter in a chain removes under every possible filter order.

Documents are aggregated into counts per failure mask, a bitmask of the filters they fail. Orders
are indexed by Lehmer rank, so those sharing a prefix form a contiguous interval. A mask is removed
at the last step of any prefix in which it fails only the last filter. Its count is therefore added
at the start of each such interval and subtracted at the end (a difference array), and a cumulative
sum over the ranks gives the totals for all orders. No order is executed, and no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capweave.functions.columns import (
    ColumnOrName,
    as_column,
    alias_columns,
    record,
    explode_structs,
)
from capweave.functions.series import so_far
from capweave.llm.batches import sanitize_text
from capweave.llm.words import WORD_PATTERN
from capweave.sources.scratch import materialize
from capweave.sources.tables import literal_table

# Seven filters have 5,040 permutations, which bounds the broadcast interval and step tables.
MAX_FILTERS = 7


def text_filters(
    text: ColumnOrName = "text",
    min_words: int = 100,
    min_distinct_percent: int = 80,
    max_capitals_percent: int = 10,
    symbols: str = "[#$%&*|]",
) -> dict[str, Column]:
    """Build failure conditions: too short (A), repetitive (B), excess uppercase (C), has a symbol (D).

    Null text is treated as empty. A value exactly at a threshold passes.
    """
    sanitized = sanitize_text(text)
    words = F.regexp_extract_all(sanitized, F.lit(WORD_PATTERN), 0)
    n_words, n_distinct = (
        F.size(array).cast("long") for array in (words, F.array_distinct(words))
    )
    n_capitals = F.regexp_count(sanitized, F.lit("[A-Z]")).cast("long")
    return {
        "A": n_words < min_words,
        "B": 100 * n_distinct < min_distinct_percent * n_words,
        "C": 100 * n_capitals > max_capitals_percent * F.length(sanitized).cast("long"),
        "D": sanitized.rlike(symbols),
    }


def failure_masks(
    docs: DataFrame,
    filters: Sequence[Column],
    part: ColumnOrName,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``part``, the full-text ``digest`` and the failure ``mask`` for each row.

    Bit i of the mask is set if the i-th condition is true; a null condition passes. A null part or
    text is treated as an empty string. Other columns are dropped to avoid name collisions.
    """
    bits = (
        F.when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(filters)
    )
    return docs.select(
        F.col(doc_id).alias("doc_id"),
        F.coalesce(as_column(part).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)).alias("digest"),
        sum(bits, F.lit(0)).alias("mask"),
    )


def count_masks(
    masks: DataFrame, duplicate_bit: int, metrics: Mapping[str, Column]
) -> DataFrame:
    """Count ``documents`` and matches for each condition in ``metrics``, by ``part`` and ``mask``.

    ``duplicate_bit`` is set if a row with a smaller id has the same text, regardless of that row's
    part or filter results. Repeated rows are all counted but are not duplicates of each other, and
    rows with a null id are excluded from deduplication. Duplicates are pre-aggregated before the
    shuffle, so even a heavily duplicated text sends only one row per part and metric to a task.
    """
    flags = {
        name: F.coalesce(condition, F.lit(False)) for name, condition in metrics.items()
    }
    group_keys = ["digest", "part", "mask", *flags]
    row_counts = (
        masks.withColumns(flags)
        .groupBy("doc_id", *group_keys)
        .agg(F.count("*").alias("_rows"))
    )
    group_counts = row_counts.groupBy(*group_keys, F.isnull("doc_id")).agg(
        F.expr("sum(_rows) AS _all"),
        F.expr("min(doc_id) AS _first"),
        F.expr("min_by(_rows, doc_id) AS _of_first"),
    )
    n_originals = F.expr(
        "CASE WHEN _first IS NULL THEN _all"
        " WHEN _first = min(_first) OVER (PARTITION BY digest) THEN _of_first ELSE 0 END"
    )
    count_structs = [
        record(mask="mask", documents="_originals"),
        record(
            mask=F.col("mask").bitwiseOR(1 << duplicate_bit),
            documents=F.expr("_all - _originals"),
        ),
    ]
    exploded = group_counts.withColumn("_originals", n_originals).select(
        "part", *flags, explode_structs(count_structs)
    )
    metric_sums = {
        name: F.sum(F.col(name).cast("long") * F.col("documents")) for name in flags
    }
    return exploded.groupBy("part", "mask").agg(
        *alias_columns({"documents": F.sum("documents"), **metric_sums})
    )


def audit_orders(counts: DataFrame, letters: str) -> DataFrame:
    """Expand ``count_masks`` output to one row per ``part``, ``filter_order`` and ``step``.

    ``letters`` names the filters, starting at bit 0. Within a part, ``kept`` counts the documents
    remaining after the step and ``removed`` those it drops. Among documents that fail the step's
    filter, ``redundant`` counts those already removed and ``unique_fails`` those that fail no other
    filter. Each metric column counts the matching removed documents. ``shapley`` is the filter's
    ``removed`` summed over all orders; divide by the number of orders to get its Shapley value.
    Steps with zero counts are included. Empty input has no parts and produces empty output.
    """
    if not 0 < len(set(letters)) == len(letters) <= MAX_FILTERS:
        raise ValueError(
            f"name 1 to {MAX_FILTERS} filters, each by a letter of its own"
        )
    metric_cols = [
        name for name in counts.columns if name not in ("part", "mask", "documents")
    ]
    counts, measures = materialize(counts), {"removed": "documents"} | dict(
        zip(metric_cols, metric_cols)
    )

    endpoints = counts.join(
        F.broadcast(_interval_endpoints(counts, len(letters))), "mask"
    )
    signed_sums = {
        name: F.sum(F.col("_sign") * F.col(source)) for name, source in measures.items()
    }
    deltas = endpoints.groupBy("part", "step", "_rank").agg(*alias_columns(signed_sums))
    grid = _build_step_grid(counts, letters).join(
        deltas, ["part", "step", "_rank"], "left"
    )
    rank_window = so_far(Window.partitionBy("part", "step").orderBy("_rank"))
    totals = grid.fillna(0, list(measures)).withColumns(
        {name: F.sum(name).over(rank_window) for name in measures}
    )

    cumulative_removed = F.sum("removed").over(
        so_far(Window.partitionBy("part", "_rank").orderBy("step"))
    )
    return totals.select(
        "part",
        "filter_order",
        F.col("step").cast("int"),
        (F.col("_documents") - cumulative_removed).alias("kept"),
        "removed",
        F.expr("_fails - removed AS redundant"),
        "unique_fails",
        *metric_cols,
        F.sum("removed").over(Window.partitionBy("part", "_bit")).alias("shapley"),
    )


def rank_interval(prefix: Sequence[int], n: int) -> range:
    """Return the Lehmer ranks of the permutations of 0 to n - 1 that start with ``prefix``."""
    digits = (
        item - sum(used < item for used in prefix[:i]) for i, item in enumerate(prefix)
    )
    first_rank = sum(digit * factorial(n - 1 - i) for i, digit in enumerate(digits))
    return range(first_rank, first_rank + factorial(n - len(prefix)))


def removal_rank_intervals(mask: int, n: int) -> Iterator[tuple[int, range]]:
    """Yield (step, rank interval) pairs for the orders that remove ``mask`` at that 1-based step."""
    failed = [bit for bit in range(n) if mask >> bit & 1]
    passed = [bit for bit in range(n) if bit not in failed]
    for n_passed in range(len(passed) + 1):
        for prefix in permutations(passed, n_passed):
            for failed_bit in failed:
                yield n_passed + 1, rank_interval((*prefix, failed_bit), n)


def _interval_endpoints(counts: DataFrame, n: int) -> DataFrame:
    endpoints = [
        (mask, step, rank, sign)
        for mask in range(1 << n)
        for step, ranks in removal_rank_intervals(mask, n)
        for rank, sign in ((ranks.start, 1), (ranks.stop, -1))
    ]
    mask, step, rank, sign = zip(*endpoints)
    return literal_table(
        counts.sparkSession, mask=mask, step=step, _rank=rank, _sign=sign
    )


def _build_step_grid(counts: DataFrame, letters: str) -> DataFrame:
    """Build one row per part, filter order and step, with the order-independent counts."""
    rows = [
        (rank, "".join(letters[bit] for bit in order), step, 1 << bit)
        for rank, order in enumerate(permutations(range(len(letters))))
        for step, bit in enumerate(order, 1)
    ]
    rank, order, step, bit = zip(*rows)
    steps = literal_table(
        counts.sparkSession, _rank=rank, filter_order=order, step=step, _bit=bit
    )
    filter_bit = F.explode(F.lit(sorted(set(bit))))
    by_filter = counts.withColumn("_bit", filter_bit).groupBy("part", "_bit")
    return by_filter.agg(
        F.expr("sum(documents) AS _documents"),
        F.expr("sum(IF(mask & _bit > 0, documents, 0)) AS _fails"),
        F.expr("sum(IF(mask = _bit, documents, 0)) AS unique_fails"),
    ).join(F.broadcast(steps), "_bit")

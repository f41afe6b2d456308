"""Top-k maximum inner product search (MIPS) for a set of queries over a table of vectors.

Vectors are grouped into shells of similar norm, and each shell is hash-partitioned into blocks of
bounded size, which tasks index and search by collision counting. Blocks are searched in rounds of
increasing size, largest norms first. After each round, a query's k-th best score becomes its
threshold. The query skips shells whose norms are too small to reach the threshold, and in the other
shells expands its search windows only as far as the threshold requires. See Huang et al., *Accurate
and fast asymmetric locality-sensitive hashing scheme for maximum inner product search* (2018).
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capweave.llm.collisions import CollisionIndex, LshConfig
from capweave.sources.scratch import materialize, release, scratch_scope

# Norms within a shell differ by at most this factor, so 8,400 shells cover the range of doubles.
SHELL_RATIO = 2**0.25
ROUND_GROWTH_FACTOR = 4
# Measured in shells. Well above any floating-point error in the logarithm of a score.
_ROUNDING_TOLERANCE = 1e-6


class _NormShell(NamedTuple):
    """A group of vectors with the same rounded log norm, and the blocks that store them."""

    level: int
    blocks: range


def top_k_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    hashing: LshConfig = LshConfig(),
    vec_id: str = "vec_id",
    vector: str = "embedding",
    block_vectors: int = 8192,
    block_queries: int = 32_768,
    first_wave: int = 16,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Each task indexes about ``block_vectors`` vectors once, and runs up to about ``block_queries``
    queries against that index. The first round searches ``first_wave`` blocks.

    Scores are exact, in double precision, and ties are broken by the smaller id. Vectors with the
    query's id or a different dimension are not candidates. Rows with a null id, and vectors that
    are null, zero or not all finite, are dropped. Duplicate rows count once; other columns are
    ignored. The result is empty if either input is empty.
    """
    if min(k, block_vectors, block_queries, first_wave) < 1:
        raise ValueError("k and the sizes of blocks and waves must be positive")
    with scratch_scope() as retain:
        query_vectors, indexed = (
            materialize(_prepare_vectors(df, vec_id, vector))
            for df in (queries, vectors)
        )
        shells = _build_shells(indexed, block_vectors)
        n_query_partitions = max(1, math.ceil(query_vectors.count() / block_queries))
        query_vectors = query_vectors.withColumn(
            "lane", _dealt(F.lit(n_query_partitions))
        )
        query_partition_ids = F.explode(
            F.sequence(F.lit(0), F.lit(n_query_partitions - 1))
        )
        indexed = indexed.withColumns(
            {"block": _assign_block(shells), "lane": query_partition_ids}
        )

        top_k = None
        for round_shells in _plan_search_rounds(shells, first_wave):
            routed_queries = _route_queries_to_blocks(
                _with_score_thresholds(query_vectors, top_k, k), round_shells
            )
            matches = _search(
                routed_queries, _vectors_for_round(indexed, round_shells), k, hashing
            )
            previous_top_k, top_k = top_k, materialize(_merge_top_k(matches, top_k, k))
            if previous_top_k is not None:
                release(previous_top_k)
        return retain(top_k)


def _prepare_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """Return the distinct valid vectors, with the logarithm of each norm as ``height``."""
    rows = df.select(
        F.col(vec_id).cast("long").alias("id"),
        F.col(vector).cast("array<double>").alias("vector"),
        F.size(vector).alias("length"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    valid_rows = rows.filter(
        F.isnotnull("id") & is_finite & F.exists("vector", lambda x: x != 0)
    )
    norm = F.least(
        F.aggregate("vector", F.lit(0.0), F.hypot), F.lit(sys.float_info.max)
    )
    with_log_norm = valid_rows.distinct().withColumn("height", F.log(SHELL_RATIO, norm))
    return with_log_norm.withColumn("level", F.rint("height").cast("int"))


def _build_shells(indexed: DataFrame, block_vectors: int) -> list[_NormShell]:
    """Build shells by descending norm, with consecutive block ids. Empty input gives one shell."""
    shells, start = [], 0
    for level, count in sorted(
        indexed.groupBy("level").count().collect(), reverse=True
    ):
        shells.append(
            _NormShell(level, range(start, start + math.ceil(count / block_vectors)))
        )
        start = shells[-1].blocks.stop
    return shells or [_NormShell(0, range(1))]


def _plan_search_rounds(
    shells: Sequence[_NormShell], first_wave: int
) -> Iterator[list[_NormShell]]:
    """Yield the shells to search in each round, clipped to that round's block range."""
    start, stop = 0, first_wave
    while start < shells[-1].blocks.stop:
        clipped = (
            range(max(s.blocks.start, start), min(s.blocks.stop, stop)) for s in shells
        )
        yield [
            _NormShell(shell.level, blocks)
            for shell, blocks in zip(shells, clipped)
            if blocks
        ]
        start, stop = stop, stop * ROUND_GROWTH_FACTOR


def _dealt(n_partitions: Column) -> Column:
    return F.pmod(F.hash("id", "vector"), n_partitions)


def _assign_block(shells: Sequence[_NormShell]) -> Column:
    position = F.array_position(
        F.lit([shell.level for shell in shells]), F.col("level")
    ).cast("int")
    start = F.element_at(F.lit([shell.blocks.start for shell in shells]), position)
    return start + _dealt(
        F.element_at(F.lit([len(shell.blocks) for shell in shells]), position)
    )


def _vectors_for_round(indexed: DataFrame, shells: Sequence[_NormShell]) -> DataFrame:
    shell_rows = indexed.filter(
        F.col("level").between(shells[-1].level, shells[0].level)
    )
    block_rows = shell_rows.filter(
        F.col("block").between(shells[0].blocks[0], shells[-1].blocks[-1])
    )
    return block_rows.drop("height", "level")


def _with_score_thresholds(
    queries: DataFrame, top_k: DataFrame | None, k: int
) -> DataFrame:
    """Add ``floor``, the minimum score a vector needs to enter each query's top ``k``."""
    if top_k is None:
        return queries.withColumn("floor", F.lit(-math.inf))
    thresholds = top_k.filter(F.col("rank") == k).selectExpr(
        "query_id AS id", "score AS floor"
    )
    return queries.join(thresholds, "id", "left").fillna({"floor": -math.inf})


def _route_queries_to_blocks(
    queries: DataFrame, shells: Sequence[_NormShell]
) -> DataFrame:
    """Replicate each query to every block in the round where a vector could reach its threshold.

    A score is bounded by the product of the norms, so all shells below some level can be pruned.
    """
    min_level = (
        F.log(SHELL_RATIO, "floor") - F.col("height") - 0.5 - _ROUNDING_TOLERANCE
    )
    levels = F.lit([shell.level for shell in shells])
    n_eligible_shells = F.size(
        F.filter(levels, lambda level: min_level.isNull() | (level >= min_level))
    )
    last_block = F.element_at(
        F.lit([shell.blocks[-1] for shell in shells]), F.col("reached")
    )
    blocks = F.explode(F.sequence(F.lit(shells[0].blocks[0]), last_block))
    active_queries = queries.withColumn("reached", n_eligible_shells).filter(
        "reached > 0"
    )
    return active_queries.select(
        "id", "vector", "length", "floor", "lane", blocks.alias("block")
    )


def _search(
    visits: DataFrame, indexed: DataFrame, k: int, hashing: LshConfig
) -> DataFrame:
    def search_block(queries: pa.Table, block: pa.Table) -> pa.Table:
        matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(queries) and len(block):
            queries = queries.sort_by("id")
            index = CollisionIndex(*_to_numpy(block.sort_by("id")), hashing)
            matches += index.search(*_to_numpy(queries), k, queries["floor"].to_numpy())
        return pa.table(
            [*map(np.concatenate, zip(*matches))], ["query_id", "vec_id", "score"]
        )

    group_keys = ("lane", "block", "length")
    cogrouped = visits.groupBy(*group_keys).cogroup(indexed.groupBy(*group_keys))
    return cogrouped.applyInArrow(
        search_block, "query_id bigint, vec_id bigint, score double"
    )


def _merge_top_k(
    matches: DataFrame, previous_top_k: DataFrame | None, k: int
) -> DataFrame:
    candidates = (
        matches
        if previous_top_k is None
        else matches.unionByName(previous_top_k.drop("rank"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def _to_numpy(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = rows["vector"].combine_chunks().flatten().to_numpy()
    return rows["id"].to_numpy(), values.reshape(len(rows), -1)

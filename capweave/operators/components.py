"""Connected components by randomised contraction.

See Łącki, Mirrokni and Włodarczyk, *Connected components at scale via local contractions* (2018).
Each iteration merges every node into the node with the smallest hash within two hops. Stars and
cliques collapse in one iteration, and paths shrink to about a third of their length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capweave.functions.columns import record, explode_structs
from capweave.sources.scratch import materialize, release


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Map each ``node`` with an edge to another node to the representative of its ``component``.

    Node IDs are numbers or strings; edges with a null endpoint are ignored. Every iteration is
    materialized, so lineage stays short and losing an executor only reruns one task.
    """
    graph = materialize(
        _normalize_edges(edges.select(F.col(src).alias("a"), F.col(dst).alias("b")))
    )
    mappings = []
    while not graph.isEmpty():
        mappings.append(materialize(_choose_representatives(graph, seed=len(mappings))))
        contracted = materialize(
            _normalize_edges(
                _relabel_nodes(
                    _relabel_nodes(graph, "a", mappings[-1]), "b", mappings[-1]
                )
            )
        )
        release(graph)
        graph = contracted

    labels = mappings.pop() if mappings else graph
    for mapping in reversed(mappings):
        propagated = materialize(
            _relabel_nodes(mapping, "leader", labels).select("node", "leader")
        )
        release(mapping, labels)
        labels = propagated
    return labels.toDF("node", "component")


def _normalize_edges(graph: DataFrame) -> DataFrame:
    return (
        graph.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_representatives(graph: DataFrame, seed: int) -> DataFrame:
    def sort_key(node: str) -> Column:
        return record(priority=F.xxhash64(F.lit(seed), node), node=node)

    def select_min_hash(candidates: DataFrame) -> DataFrame:
        representative = F.min_by("leader", F.xxhash64(F.lit(seed), "leader"))
        return candidates.groupBy("node").agg(representative.alias("leader"))

    adjacency = graph.select(
        explode_structs([record(node="a", other="b"), record(node="b", other="a")])
    )
    min_hash_node = F.least(sort_key("node"), sort_key("other"))["node"]
    one_hop_min = select_min_hash(
        adjacency.select("node", min_hash_node.alias("leader"))
    )
    # The extra hash join key gives the aggregation its own shuffle, so skewed keys can be split.
    candidates = one_hop_min.toDF("via", "leader")
    join_condition = (F.col("other") == F.col("via")) & (
        F.xxhash64("other") == F.xxhash64("via")
    )
    return select_min_hash(adjacency.join(candidates, join_condition))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its representative, if it has one.

    ``mapping`` is materialized, so both sides are plain shuffles and Spark's skew join can
    split the edges of a high-degree node.
    """
    lookup = mapping.select(
        F.col("node").alias(column), F.col("leader").alias("_leader")
    )
    joined = df.join(lookup, column, "left")
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")

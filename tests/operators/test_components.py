"""Tests for connected components on worst-case graph topologies."""

from __future__ import annotations

import random
from itertools import pairwise
from pathlib import Path

from pyspark.sql import functions as F

from capweave.operators.components import connected_components
from capweave.sources.scratch import scratch_root
from tests.support import table


def test_labels_long_chain_star_and_ring_graphs(spark, either_size):
    shuffled = random.Random(7).sample(range(1000, 1200), 200)
    chains = [list(range(150)), shuffled, [-5, 2**62]]
    star = list(range(2000, 2200))
    ring = [3000, 3001, 3002]
    edges = [edge for chain in chains for edge in pairwise(chain)]
    edges += [(leaf, star[50]) for leaf in star] + list(pairwise(ring * 2))
    edges += [(9000, 9000), (9001, None)]

    labels = connected_components(table(spark, "x bigint, y bigint", edges), "x", "y")

    components = (
        labels.groupBy("component").agg(F.sort_array(F.collect_list("node"))).collect()
    )
    assert sorted(nodes for _, nodes in components) == sorted(
        map(sorted, [*chains, star, ring])
    )
    assert all(component in nodes for component, nodes in components)


def test_supports_string_node_ids(spark):
    edges = table(
        spark, "x string, y string", [("a", "b"), ("c", "b"), ("d", "e"), ("f", "f")]
    )
    labels = dict(connected_components(edges, "x", "y").collect())
    assert labels["a"] == labels["b"] == labels["c"] != labels["d"] == labels["e"]
    assert "f" not in labels


def test_empty_edge_list_returns_no_labels(spark):
    labels = connected_components(table(spark, "x bigint, y bigint", []), "x", "y")
    assert labels.dtypes == [("node", "bigint"), ("component", "bigint")]
    assert labels.isEmpty()


def test_cleans_up_scratch_data_from_completed_iterations(spark):
    root = Path(scratch_root(spark))
    paths_before = set(root.iterdir())
    chain = table(spark, "x bigint, y bigint", list(pairwise(range(200))))
    assert connected_components(chain, "x", "y").count() == 200
    assert len(set(root.iterdir()) - paths_before) <= 2

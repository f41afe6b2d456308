"""Tests for source mixing: target sizes, min-cost flow allocation and document sampling."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from capweave.llm import mixing, quotas
from capweave.llm.mixing import mix_sources, cyclic_weights
from capweave.llm.words import word_count
from tests.llm.corpus import EDGE_CASE_TEXTS, split_on_whitespace
from tests.support import assert_rows_equal, get_physical_plan, table

DOCS_SCHEMA = "doc_id bigint, source string, size bigint"


def test_excess_from_capped_sources_is_redistributed_by_weight():
    sizes = {"a": 10, "b": 100, "c": 890, "d": 5}
    weights = {"a": 5, "b": 2, "c": 1}
    assert quotas.compute_capped_targets(sizes, weights, 1000, 3) == {
        "a": 30,
        "b": 300,
        "c": 670,
        "d": 0,
    }
    assert quotas.compute_capped_targets(sizes, weights, 240, 3) == {
        "a": 30,
        "b": 140,
        "c": 70,
        "d": 0,
    }
    assert quotas.sort_sources(["é", None, "Z", "a", ""]) == ["", "Z", "a", "é", None]


@pytest.mark.parametrize("seed", range(40))
def test_solver_finds_min_cost_max_flow(seed):
    rng = random.Random(seed)
    patterns = rng.sample(
        [("a",), ("b",), ("c",), ("a", "b"), ("b", "c"), ("a", "b", "c")], 4
    )
    capacities = {pattern: rng.choice([0, 1, 2, 4]) for pattern in patterns}
    demands = {source: rng.randint(0, 4) for source in "abc"}

    def compute_objective(pattern_flows):
        cost = sum(
            pattern_flows[pattern] ** 2 / capacities[pattern]
            for pattern in patterns
            if capacities[pattern]
        )
        return -sum(pattern_flows.values()), cost

    def enumerate_allocations(source):
        source_patterns = [pattern for pattern in patterns if source in pattern]
        splits = product(range(demands[source] + 1), repeat=len(source_patterns))
        return [
            Counter(dict(zip(source_patterns, split)))
            for split in splits
            if sum(split) <= demands[source]
        ]

    totals = (
        sum(allocations, Counter())
        for allocations in product(*map(enumerate_allocations, "abc"))
    )
    optimum = min(
        compute_objective(t)
        for t in totals
        if all(t[pattern] <= 2 * capacities[pattern] for pattern in patterns)
    )
    flows = quotas.solve_min_cost_flow(capacities, demands, max_epochs=2)
    assert (
        compute_objective(
            {pattern: sum(flows[pattern].values()) for pattern in patterns}
        )
        == optimum
    )
    assert all(
        sum(source_flows.get(s, 0) for source_flows in flows.values()) <= demands[s]
        for s in demands
    )
    assert (
        min(flow for source_flows in flows.values() for flow in source_flows.values())
        >= 0
    )


@pytest.mark.usefixtures("either_size")
def test_sources_meet_targets_within_half_a_document(spark):
    rng = random.Random(1)
    sources = ["hot"] * 3000 + ["b"] * 1500 + [None] * 900 + ["a"] * 60
    docs_df = table(
        spark, DOCS_SCHEMA, [(*doc, rng.randint(1, 80)) for doc in enumerate(sources)]
    )
    mix = mix_sources(docs_df, cyclic_weights(5, 2, 1), "size")
    rows = mix.documents.collect()
    report = {row.source: row for row in mix.sources.collect()}

    assert "Exchange hashpartitioning" not in get_physical_plan(mix.documents)
    assert report["a"].target == 3 * report["a"].source_size
    assert report["b"].target == pytest.approx(2 * report["hot"].target)
    assert sum(row.target for row in report.values()) == pytest.approx(
        sum(r.size for r in rows)
    )
    for source, stats in report.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - stats.target) <= 41
        )
        epochs = int(stats.target // stats.source_size)
        assert {row.copies for row in source_rows} <= {epochs, min(epochs + 1, 3)}
    assert mix.repeated().count() == sum(row.copies for row in rows)


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs_df = table(spark, DOCS_SCHEMA, [(n, "a", 1) for n in range(400)])
    baseline, repartitioned, reseeded = (
        set(mix_sources(df, {"a": 1}, "size", 0.5, seed=seed).repeated().collect())
        for df, seed in ((docs_df, 0), (docs_df.repartition(7), 0), (docs_df, 1))
    )
    assert (
        baseline == repartitioned != reseeded and len(baseline) == len(reseeded) == 200
    )


def test_shared_documents_are_allocated_to_minimize_repetition(spark):
    memberships = (
        [["code"]] * 100 + [["web", "code", "web"]] * 200 + [["web"]] * 500 + [[], None]
    )
    rows = [(n, sources, 10) for n, sources in enumerate(memberships)]
    docs_df = table(spark, "doc_id bigint, source array<string>, size int", rows)
    mixed_df = mix_sources(docs_df, {"code": 3, "web": 1}, "size").repeated()
    assert_rows_equal(
        mixed_df.groupBy(F.size("source"), "drawn_for").count(),
        [(1, "code", 200), (3, "code", 400), (1, "web", 200)],
    )


def test_membership_pattern_can_be_split_between_two_sources(spark):
    rows = [(n, ["a", "b"], 10) for n in range(100)]
    docs_df = table(spark, "doc_id bigint, source array<string>, size int", rows)
    mix = mix_sources(docs_df, {"a": 1, "b": 4}, "size", share=1.5)
    assert_rows_equal(
        mix.repeated().groupBy("drawn_for").count(), [("a", 30), ("b", 120)]
    )
    assert_rows_equal(mix.documents.groupBy("copies").count(), [(1, 50), (2, 50)])


def test_handles_edge_cases_and_empty_input(spark):
    rows = [(None, None, text, "x", 1) for text in EDGE_CASE_TEXTS * 2] + [
        (1, "void", None, "x", 1)
    ]
    docs_df = table(
        spark, "doc_id int, source string, text string, copies string, draw int", rows
    )
    mix = mix_sources(docs_df, cyclic_weights(5, 2), word_count("text"))
    assert mix.documents.columns == [*docs_df.columns, "drawn_for"]
    assert_rows_equal(
        mix.documents.select(word_count("text"), "copies"),
        [
            (len(split_on_whitespace(row[2])), int(bool(split_on_whitespace(row[2]))))
            for row in rows
        ],
    )
    assert all(
        df.isEmpty() for df in mix_sources(docs_df.limit(0), {}, word_count("text"))
    )


def test_too_many_patterns_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_PATTERNS", 2)
    with pytest.raises(ValueError, match="sets of sources"):
        mix_sources(
            table(spark, DOCS_SCHEMA, [(n, str(n), 1) for n in range(3)]), {}, "size"
        )

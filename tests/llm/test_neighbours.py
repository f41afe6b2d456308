"""Tests for collision-counting LSH search, compared against brute force."""

from __future__ import annotations

from collections import namedtuple
from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from capweave.llm import neighbours
from capweave.llm.collisions import (
    CollisionIndex,
    LshConfig,
    SortedProjections,
    QueryWindows,
)
from capweave.llm.neighbours import top_k_inner_products
from capweave.sources import scratch
from tests.support import assert_rows_equal, get_physical_plan, table

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
Wave = namedtuple("Wave", "visits blocks plan")


def make_point_cloud(kind, count, rng):
    points = rng.standard_normal((count, 48))
    if kind == "sphere":
        return points / np.linalg.norm(points, axis=1, keepdims=True)
    if kind == "clusters":
        return (
            rng.standard_normal((12, 48))[rng.integers(12, size=count)] + 0.2 * points
        )
    return points * rng.lognormal(0, 1, (count, 1))


@pytest.fixture
def waves(monkeypatch):
    """Record the query-block pair count, block count and physical plan of each search wave."""
    original_search, recorded = neighbours._search, []

    def recording_search(visits, indexed, *args):
        result = original_search(visits, indexed, *args)
        block_count = indexed.select("block").distinct().count()
        recorded.append(Wave(visits.count(), block_count, get_physical_plan(result)))
        return result

    monkeypatch.setattr(neighbours, "_search", recording_search)
    return recorded


@pytest.mark.parametrize("kind", ["sphere", "clusters", "uneven norms"])
def test_recall_is_high_and_scores_are_exact_across_blocks(spark, waves, kind):
    points = make_point_cloud(kind, 3000, np.random.default_rng(1))
    vectors = table(spark, VECTORS_SCHEMA, list(enumerate(points.tolist())))
    queries = vectors.filter("vec_id % 30 = 0")
    result = top_k_inner_products(
        queries, vectors, 10, block_vectors=1200, block_queries=40
    )
    assert waves and not any(
        "Cartesian" in wave.plan or "NestedLoop" in wave.plan for wave in waves
    )

    rows, hits = sorted(result.collect()), 0
    assert [row[:2] for row in rows] == [
        (q, r + 1) for q in range(0, 3000, 30) for r in range(10)
    ]
    for row in rows:
        scores = np.delete(points @ points[row.query_id], row.query_id)
        assert row.score == pytest.approx(
            points[row.vec_id] @ points[row.query_id], rel=1e-12
        )
        assert row.vec_id != row.query_id
        hits += row.score >= np.sort(scores)[-10] - 1e-9
    assert hits / len(rows) >= 0.95


def test_finds_neighbours_in_same_block_as_a_closer_match(spark, monkeypatch):
    points = make_point_cloud("sphere", 120 * 40, np.random.default_rng(3))
    first_block = spark.range(1, len(points)).filter("pmod(hash(id), 120) = 0")
    neighbour_ids = [row.id for row in first_block.collect()][:20]
    for vec_id, noise_scale in zip(
        neighbour_ids, [0.01, *np.linspace(0.5, 0.8, 19)], strict=True
    ):
        neighbour = points[0] + noise_scale * points[vec_id]
        points[vec_id] = neighbour / np.linalg.norm(neighbour)
    vectors = table(spark, VECTORS_SCHEMA, list(enumerate(points.tolist())))
    monkeypatch.setattr(
        neighbours, "_dealt", lambda num_blocks: F.pmod(F.hash("id"), num_blocks)
    )
    result = top_k_inner_products(
        vectors.filter("vec_id = 0"), vectors, 20, block_vectors=40
    )
    assert {row.vec_id for row in result.collect()} == set(neighbour_ids)


def test_search_verifies_only_a_small_fraction_of_vectors():
    points = make_point_cloud("sphere", 8000, np.random.default_rng(2))
    index = CollisionIndex(np.arange(8000), points, LshConfig())
    assert len(list(index.search(np.arange(50), points[:50], 10))) == 50
    assert index.verified < 0.15 * 50 * 8000


@pytest.mark.parametrize("size", [1, 63, 128, 1000])
def test_incremental_widening_matches_single_step_collision_counts(size):
    rng = np.random.default_rng(size)
    projected = rng.standard_normal((300, size))
    centres = rng.standard_normal(300)
    projections = SortedProjections(projected)
    windows = QueryWindows(projections, centres)
    for half_width in [0.0, 0.01, 0.3, 0.3, 1.0, 20.0]:
        windows.widen(half_width)
        single_step = QueryWindows(projections, centres)
        single_step.widen(half_width)
        exact = (np.abs(projected - centres[:, None]) <= half_width).sum(axis=0)
        assert (windows.collisions == single_step.collisions).all()
        assert (
            windows.collisions == exact if size <= 128 else windows.collisions >= exact
        ).all()


@pytest.mark.parametrize("shortfall", [1.0, LshConfig().growth])
def test_collision_threshold_bounds_miss_rate_for_narrow_windows(shortfall):
    config, radius = LshConfig(), 0.9
    half_width = config.half_width * radius / shortfall
    offsets = np.random.default_rng(6).normal(0, radius, (10_000, config.projections))
    missed = (np.abs(offsets) <= half_width).sum(axis=1) < config.collision_threshold(
        radius, half_width
    )
    assert config.miss_rate / 2 < missed.mean() <= config.miss_rate


@pytest.mark.parametrize("length", [1, 2, 7, 64, 301])
def test_identical_vectors_get_equal_scores_for_any_block_size(length):
    vector, query = np.random.default_rng(length).standard_normal((2, 1, length))
    scores = set()
    for size in (1, 2, 3, 50, 400):
        index = CollisionIndex(
            np.arange(size), vector.repeat(size, axis=0), LshConfig()
        )
        scores.update(next(index.search(np.array([-1]), query, size))[2])
    assert len(scores) == 1


def test_min_score_reduces_verifications_and_preserves_recall():
    points = make_point_cloud("sphere", 4000, np.random.default_rng(4))
    ids = np.arange(50)
    scores = points[:50] @ points[50:].T
    min_scores = np.sort(scores)[:, -2] - 1e-9
    baseline, pruned = (
        CollisionIndex(np.arange(50, 4000), points[50:], LshConfig()) for _ in "ab"
    )
    list(baseline.search(ids, points[:50], 20))
    results = [
        top_scores
        for _, _, top_scores in pruned.search(ids, points[:50], 20, min_scores)
    ]
    assert pruned.verified < baseline.verified / 2
    assert all(
        (top_scores >= min_score).all()
        for top_scores, min_score in zip(results, min_scores)
    )
    assert sum(map(len, results)) >= 0.95 * 2 * 50


def test_prunes_low_norm_vectors_and_cleans_up_scratch(
    spark, waves, tmp_path, monkeypatch
):
    points = make_point_cloud("uneven norms", 2000, np.random.default_rng(5))
    vectors = table(spark, VECTORS_SCHEMA, list(enumerate(points.tolist())))
    monkeypatch.setattr(scratch, "scratch_root", lambda _: str(tmp_path))
    result = top_k_inner_products(
        vectors.filter("vec_id < 20"), vectors, 3, block_vectors=40
    )
    assert sum(wave.visits for wave in waves) < 0.3 * 20 * sum(
        wave.blocks for wave in waves
    )
    scores = points[:20] @ points.T
    np.fill_diagonal(scores, -inf)
    assert result.count() == 60
    assert all(
        row.score >= np.sort(scores[row.query_id])[-3] - 1e-9
        for row in result.collect()
    )
    assert len(list(tmp_path.iterdir())) == 1


def test_lowest_norm_vector_ranks_first_when_all_scores_are_negative(spark):
    vectors = table(
        spark, VECTORS_SCHEMA, [(0, [-1.0]), *((n, [2.0**n]) for n in range(1, 5))]
    )
    result = top_k_inner_products(
        vectors.filter("vec_id = 0"), vectors, 1, first_wave=2
    )
    assert_rows_equal(result, [(0, 1, 1, -2.0)])


@pytest.mark.parametrize("first_wave", [1, 16])
def test_breaks_ties_between_identical_vectors_by_smallest_id(spark, first_wave):
    vectors = table(
        spark, VECTORS_SCHEMA, [(n, [0.1, 0.7, -0.3]) for n in range(500, 0, -1)]
    )
    options = {"block_vectors": 100, "first_wave": first_wave}
    result = top_k_inner_products(vectors.filter("vec_id = 2"), vectors, 3, **options)
    assert_rows_equal(result.select("rank", "vec_id"), [(1, 1), (2, 3), (3, 4)])


def test_handles_fewer_than_k_candidates_and_invalid_vectors(spark):
    valid = [
        (0, [1.0, 0.0]),
        (1, [-2.0, 0.0]),
        (1, [-2.0, 0.0]),
        (2, [3.0, 4.0]),
        (3, [5.0]),
    ]
    invalid = [None, [], [0.0, -0.0], [1.0, None], [nan, 1.0], [-inf, 1.0]]
    rows = [*valid, (None, [9.0, 9.0]), *enumerate(invalid, 10)]
    vectors = table(spark, f"{VECTORS_SCHEMA}, score int, id int", rows)
    assert_rows_equal(
        top_k_inner_products(vectors.filter("vec_id NOT IN (1, 2)"), vectors, 20),
        [(0, 1, 2, 3.0), (0, 2, 1, -2.0)],
    )
    assert top_k_inner_products(vectors, vectors.limit(0), 20).isEmpty()
    assert top_k_inner_products(vectors.limit(0), vectors, 20).isEmpty()

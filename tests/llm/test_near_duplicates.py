"""Tests for SetSketch and near-duplicate grouping, checked against exact all-pairs comparison."""

from __future__ import annotations

from unittest import mock

import numpy as np
import pytest

from capweave.llm import near_duplicates
from capweave.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from capweave.llm.setsketch import SketchPairs, merge_sketches, sketch_sets
from capweave.llm.shingles import SimilarityConfig
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    brute_force_duplicate_groups,
)
from tests.support import assert_rows_equal, table

DOCS_SCHEMA = "doc_id bigint, text string"


def compute_sketches(sets, size=276):
    set_indices = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    return sketch_sets(
        np.concatenate(sets).astype(np.uint64), set_indices, len(sets), size
    )


def make_edge_case_corpus():
    """Build clusters around the threshold, a transitive chain and texts that share a passage."""
    generator, texts = TextGenerator(2), []
    for max_edits in (1, 2, 4, 6):
        original = generator.words(100)
        texts += [
            generator.edited(original, generator.randint(0, max_edits))
            for _ in range(25)
        ]
    chain = generator.words(400)
    texts += [chain[start : start + 100] for start in range(0, 300, 8)]
    passage = generator.words(80)
    for _ in range(60):
        suffix = generator.words(generator.randint(1, 40))
        texts += [passage + suffix, passage + generator.edited(suffix, 1)][
            : generator.randint(1, 2)
        ]
    texts += [generator.words(generator.randint(1, 60)) for _ in range(20)]
    doc_texts = [" ".join(words) for words in texts]
    doc_texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        doc_texts[0],
        doc_texts[0].replace(" ", "\n "),
    ]
    return list(zip(generator.sample(range(-50, 5000), len(doc_texts)), doc_texts))


def test_sketch_depends_only_on_its_set_and_merge_equals_union():
    left = np.arange(0, 30_000)
    right = np.arange(29_990, 30_020)
    sketches = compute_sketches(
        [left, np.array([]), right, np.union1d(left, right), right[::-1]]
    )
    assert (compute_sketches([right])[0] == sketches[2]).all() and (
        sketches[4] == sketches[2]
    ).all()
    assert not sketches[1].any()
    assert (merge_sketches(sketches[0], sketches[2]) == sketches[3]).all()


@pytest.mark.parametrize(
    ("shared", "own"), [(400, (50, 50)), (400, (0, 100)), (4, (0, 1))]
)
def test_joint_estimates_are_unbiased_and_do_not_prune_pairs_at_threshold(shared, own):
    starts = np.arange(300) * 10_000
    left = compute_sketches(
        [np.arange(start - own[0], start + shared) + 500 for start in starts]
    )
    right = compute_sketches(
        [np.arange(start, start + shared + own[1]) + 500 for start in starts]
    )
    pairs = SketchPairs(left, right, *(np.full(300, shared + extra) for extra in own))
    assert pairs.estimate().mean() == pytest.approx(0.8, abs=0.01)
    assert pairs.estimate().std() <= 1.02 * (left == right).mean(axis=1).std()
    assert pairs.may_reach(0.8, 1e-6).all()
    assert not pairs.may_reach(0.97, 1e-6).any()


@pytest.mark.parametrize(("length", "percent"), [(2, 80), (5, 80), (3, 55)])
def test_groups_match_brute_force(spark, length, percent):
    rows = make_edge_case_corpus()
    groups_df = near_duplicate_groups(
        table(spark, DOCS_SCHEMA, rows), SimilarityConfig(length, percent / 100)
    )
    assert_rows_equal(groups_df, brute_force_duplicate_groups(rows, length, percent))


@pytest.mark.usefixtures("as_if_huge")
def test_keeps_one_row_per_group_without_broadcast_joins(spark):
    rows = make_edge_case_corpus()
    docs_df = table(
        spark,
        f"{DOCS_SCHEMA}, kept int, digest int",
        [(*row, 1, 2) for row in rows + rows[:40]],
    )
    canonical_ids = {row[0] for row in brute_force_duplicate_groups(rows, 5) if row[3]}
    assert_rows_equal(
        drop_near_duplicates(docs_df),
        [(*row, 1, 2) for row in rows if row[0] in canonical_ids],
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(101)]
    rows = [
        (n, " ".join(doc_words))
        for n, doc_words in enumerate([words, words[:81], words[21:]])
    ]
    groups_df = near_duplicate_groups(
        table(spark, DOCS_SCHEMA, rows), SimilarityConfig(2)
    )
    assert_rows_equal(
        groups_df, [(0, 100, 0, True), (1, 80, 0, False), (2, 79, 2, True)]
    )


def run_deduplication(spark, texts):
    """Return the kept IDs and candidate pair counts per step, asserting that no pair repeats."""
    docs_df = table(
        spark, DOCS_SCHEMA, [(n, " ".join(words)) for n, words in enumerate(texts)]
    )
    candidates_by_step = []
    original_confirm = near_duplicates._confirm

    def record_and_confirm(candidates_df, *args):
        candidates_by_step.append([frozenset(pair) for pair in candidates_df.collect()])
        return original_confirm(candidates_df, *args)

    with mock.patch.object(near_duplicates, "_confirm", record_and_confirm):
        kept_rows = (
            near_duplicate_groups(docs_df, SimilarityConfig(2)).filter("kept").collect()
        )
    assert len({pair for pairs in candidates_by_step for pair in pairs}) == sum(
        map(len, candidates_by_step)
    )
    return sorted(row.doc_id for row in kept_rows), [*map(len, candidates_by_step)]


def test_large_clusters_and_shared_passages_avoid_pair_explosion(spark):
    generator = TextGenerator(3)
    original = generator.words(120)
    passage = generator.words(90)
    texts = [original] * 500 + [generator.edited(original, 1) for _ in range(600)]
    texts += [
        generator.edited(original, 9),
        *(passage + generator.words(20) for _ in range(600)),
    ]
    kept_ids, candidate_counts = run_deduplication(spark, texts)
    assert kept_ids == [0, *range(1100, 1701)]
    assert len(candidate_counts) == 2 and sum(candidate_counts) < 5 * len(texts)


def test_cluster_without_hub_is_connected_with_few_candidate_pairs(spark):
    generator = TextGenerator(4)
    original = generator.words(100)
    texts = [generator.edited(original, 3) for _ in range(1500)]
    kept_ids, candidate_counts = run_deduplication(spark, texts)
    assert kept_ids == [0]
    assert sum(candidate_counts) < 30 * len(texts)


def test_cluster_just_below_threshold_has_no_false_negatives(spark):
    generator = TextGenerator(5)
    original = generator.words(100)
    texts = [generator.edited(original, 5) for _ in range(200)]
    expected = brute_force_duplicate_groups(enumerate(map(" ".join, texts)), 2)
    assert run_deduplication(spark, texts)[0] == [row[0] for row in expected if row[3]]


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    rows = [(None, "a b"), (7, "A b"), (7, "A b"), (None, "c"), (None, None), (7, "d")]
    assert_rows_equal(
        near_duplicate_groups(table(spark, DOCS_SCHEMA, rows)),
        [
            (None, 1, 7, False),
            *[(7, 1, 7, True)] * 3,
            (None, 1, None, True),
            (None, 0, None, True),
        ],
    )
    assert drop_near_duplicates(table(spark, DOCS_SCHEMA, [])).isEmpty()

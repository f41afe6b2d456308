"""Tests for text statistics against a Python reference and both quality models on held-out texts."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from capweave.llm import quality_trees
from capweave.llm.ngram_model import SparseMatrix, fit_logistic, train_ngram_model
from capweave.llm.quality_rules import COUNT_COLUMNS, with_quality_verdict
from capweave.llm.quality_trees import BoostingParams, fit_forest, train_quality_forest
from capweave.llm.text_statistics import compute_text_counts
from capweave.llm.training import sample_labelled_texts, sigmoid
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_labelled_corpus,
    split_on_whitespace,
)
from tests.support import assert_rows_equal, get_physical_plan, table

LABELLED_SCHEMA = "doc_id bigint, text string, quality int"


def plain_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@pytest.fixture(scope="module")
def training(spark):
    return table(spark, LABELLED_SCHEMA, make_labelled_corpus(300))


@pytest.fixture(scope="module")
def unseen(spark):
    return table(spark, LABELLED_SCHEMA, make_labelled_corpus(200, seed=1))


@pytest.fixture(scope="module")
def ngram_model(training):
    return train_ngram_model(training, training)


@settings(deadline=None)
@given(
    st.lists(st.text("ab é😀#|\n\r\x0b\x1c\u00a0", max_size=60), min_size=1, max_size=6)
)
def test_text_counts_match_python_reference(texts):
    counts = compute_text_counts(pa.array(texts))
    assert list(zip(*(counts[name] for name in COUNT_COLUMNS))) == list(
        map(plain_counts, texts)
    )


def test_logistic_regression_converges_to_optimum():
    rng = np.random.default_rng(0)
    dense = rng.standard_normal((4000, 3))
    targets = (rng.random(4000) < sigmoid(dense @ [2.0, -1.0, 0.0] + 0.5)).astype(float)
    rows, columns = np.indices(dense.shape).reshape(2, -1)
    matrix = SparseMatrix(rows, columns, dense.ravel(), dense.shape)
    weights, bias = fit_logistic(matrix, targets, ridge=0.1)
    gradient = dense.T @ (sigmoid(dense @ weights + bias) - targets) + 0.1 * weights
    assert np.abs(gradient).max() < 0.01
    assert [*weights, bias] == pytest.approx([2.0, -1.0, 0.0, 0.5], abs=0.15)


def test_filter_keeps_only_high_quality_held_out_texts(ngram_model, unseen):
    result = with_quality_verdict(unseen, ngram_model)
    assert "Exchange" not in get_physical_plan(result)
    assert_rows_equal(
        result.groupBy("quality", "base_failed", "kept").count(),
        [(0, False, False, 50), (1, False, True, 150)],
    )


def test_probabilities_are_calibrated_to_noisy_labels(spark, unseen):
    generator = TextGenerator(5)
    rows = [
        (n, text, label ^ (generator.random() < 0.2))
        for n, text, label in make_labelled_corpus(2000)
    ]
    noisy = table(spark, LABELLED_SCHEMA, rows)
    result = with_quality_verdict(unseen, train_ngram_model(noisy, noisy))
    means = dict(result.groupBy("quality").avg("probability").collect())
    assert means == pytest.approx({0: 0.2, 1: 0.8}, abs=0.08)


def test_base_rules_override_model_and_reject_edge_case_texts(spark, ngram_model):
    words = [f"{word}{n}" for n, word in enumerate(TextGenerator(1).words(100))]
    boundary_cases = [
        words[:49],
        words[:50],
        words[:75] + words[:25],
        words[:74] + words[:25],
    ]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *map(" ".join, boundary_cases)]
    docs = table(
        spark,
        "text string, kept int, n_words string",
        [(text, 1, "x") for text in texts],
    )
    result = with_quality_verdict(docs, ngram_model)
    assert_rows_equal(result.select(*COUNT_COLUMNS), map(plain_counts, texts))
    assert_rows_equal(
        result.filter("NOT base_failed").select("n_words"), [(50,), (100,)]
    )
    assert result.filter(
        "base_failed AND kept OR NOT probability BETWEEN 0 AND 1"
    ).isEmpty()


def test_forest_matches_reference_traversal_and_learns_feature_interaction():
    rng = np.random.default_rng(1)
    matrix = rng.random((3000, 4))
    labels = ((matrix[:, 0] > 0.3) ^ (matrix[:, 2] > 0.6)).astype(int)
    forest = fit_forest(matrix[:2000], labels[:2000], BoostingParams(trees=30, depth=3))

    def score_by_traversal(row):
        logit = forest.prior
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            logit += leaves[node - len(features)]
        return sigmoid(logit)

    scores = forest.probabilities(matrix[2000:])
    assert scores[:100] == pytest.approx(
        [score_by_traversal(row) for row in matrix[2000:2100]]
    )
    assert ((scores > 0.5) == labels[2000:]).mean() > 0.97


def test_forest_classifies_held_out_texts_regardless_of_input_partitioning(
    training, unseen
):
    forest = train_quality_forest(training, training)
    retrained = train_quality_forest(training.repartition(5), training.repartition(3))
    assert (forest.leaves == retrained.leaves).all()
    scored = quality_trees.with_quality_score(unseen, forest)
    assert_rows_equal(
        scored.groupBy("quality", "predicted").count(), [(0, 0, 50), (1, 1, 150)]
    )
    assert_rows_equal(
        quality_trees.filter_by_predicted_quality(unseen, forest),
        unseen.filter("quality = 1"),
    )


def test_edge_case_texts_get_valid_scores(spark, training):
    docs = table(
        spark,
        "text string, score string",
        [(text, "x") for text in EDGE_CASE_TEXTS * 2],
    )
    scored = quality_trees.with_quality_score(
        docs, train_quality_forest(training, training)
    )
    scores = [row.score for row in scored.collect()]
    assert len(scores) == docs.count() and scores[0] == scores[1]
    assert all(0 <= score <= 1 for score in scores)


@pytest.mark.parametrize(
    ("which", "low", "high"), [("false", 0.5, 0.5), ("quality = 1", 0.9, 1)]
)
def test_handles_empty_and_single_class_labels(training, unseen, which, low, high):
    labels = training.filter(which)
    result = with_quality_verdict(unseen, train_ngram_model(training, labels))
    result = quality_trees.with_quality_score(
        result, train_quality_forest(training, labels)
    )
    probabilities = result.select("score", "probability").collect()
    assert low <= np.min(probabilities) and np.max(probabilities) <= high


def test_sample_is_bounded_and_excludes_invalid_labels(spark, training):
    assert (
        30
        <= sample_labelled_texts(
            training, training, "quality", 40, "doc_id", "text"
        ).count()
        <= 40
    )
    rows = [
        (1, None, 1),
        (2, "b", 0),
        (2, "b", 0),
        (3, "c", 0),
        (3, "c", 1),
        (4, "d", None),
    ]
    docs = table(spark, LABELLED_SCHEMA, [*rows, (5, "e", 7), (None, "f", 1)])
    assert_rows_equal(
        sample_labelled_texts(docs, docs, "quality", 40, "doc_id", "text"),
        [(1, ""), (0, "b")],
    )

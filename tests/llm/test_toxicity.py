"""Tests for the toxicity classifier. The toxic texts are synthetic."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from capweave.llm import jobs, toxicity
from capweave.llm.toxicity import (
    hash_character_ngrams,
    train_toxicity_model,
    with_toxicity,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator
from tests.support import assert_rows_equal, get_physical_plan, table

INSULTS = ("nitwit", "blockhead", "dolt", "twerp", "oaf")


def make_corpus(count, seed):
    generator, rows = TextGenerator(seed), []
    for doc_id in range(count):
        words = generator.words(generator.choice([20, 100, 800]))
        for insult in (
            generator.choices(INSULTS, k=3 + len(words) // 100)
            if doc_id % 5 == 0
            else ()
        ):
            words.insert(generator.randrange(len(words)), insult)
        rows.append((doc_id, " ".join(words), int(doc_id % 5 == 0)))
    return rows


def train(spark, rows, **kwargs):
    docs = table(spark, "doc_id bigint, text string, toxic int", rows)
    return train_toxicity_model(docs, docs, **kwargs)


def reference_ngrams(text):
    padded = "".join(max(character, " ") for character in f" {text.lower()} ")
    return [padded[i : i + n] for n in (4, 5, 6, 7) for i in range(len(padded) - n + 1)]


def reference_term_frequencies(text):
    counts = Counter(reference_ngrams(text))
    length_norm = math.sqrt(1 + len(text) / 1000)
    return {
        hash_of(gram): math.log2(1 + count / length_norm)
        for gram, count in counts.items()
    }


@cache
def hash_of(gram):
    value = 0
    for character in gram:
        value = (value + ord(character)) * 0x9E3779B97F4A7C15 % 2**64
    return value >> 64 - toxicity.NGRAM_HASH_BITS


@pytest.fixture(scope="module")
def model(spark):
    return train(spark, make_corpus(400, 0))


def test_ngrams_do_not_cross_text_boundaries():
    texts = ["", "a", "ab", "Hello,\nWorld", "😀 Ünï 漢字"]
    text_indices, hashes = hash_character_ngrams(pa.array(texts))
    for i, text in enumerate(texts):
        assert sorted(hashes[text_indices == i]) == sorted(
            map(hash_of, reference_ngrams(text))
        )
    assert [len(array) for array in hash_character_ngrams(pa.array([""]))] == [0, 0]


def test_log_ratios_and_scores_match_python_reference(model):
    counts = {0: Counter(), 1: Counter()}
    for _, text, label in make_corpus(400, 0):
        counts[label].update(reference_term_frequencies(text))
    prior = counts[1].total() / (counts[0].total() + counts[1].total())
    log_ratios = [
        math.log((counts[1][gram] + prior) / counts[1].total())
        - math.log((counts[0][gram] + 1 - prior) / counts[0].total())
        for gram in model.vocabulary.grams
    ]
    assert hash_of(" dolt") in model.vocabulary.grams
    assert np.allclose(model.vocabulary.ratios, log_ratios, atol=1e-4)

    coefficients = dict(
        zip(model.vocabulary.grams, model.weights * model.vocabulary.ratios)
    )
    texts = [text for _, text, _ in make_corpus(20, 1)]
    frequencies = (reference_term_frequencies(text).items() for text in texts)
    margins = np.array(
        [
            sum(coefficients.get(gram, 0) * tf for gram, tf in terms)
            for terms in frequencies
        ]
    )
    assert np.allclose(
        model.scores(pa.array(texts)), 1 / (1 + np.exp(-margins - model.bias))
    )


def test_classifies_unseen_texts_regardless_of_length(model):
    long_text = " ".join(TextGenerator(2).words(100_000))
    rows = [
        *make_corpus(300, 3),
        (0, long_text, 0),
        (0, long_text + " you NITWIT, you twerp" * 30, 1),
    ]
    scores = model.scores(pa.array([text for _, text, _ in rows]))
    correct = (scores >= toxicity.THRESHOLD) == [label for *_, label in rows]
    assert correct.mean() >= 0.98 and correct[-2:].all()


def test_training_is_robust_to_sharding_and_row_order(spark, model, monkeypatch):
    assert np.array_equal(
        train(spark, make_corpus(400, 0)[::-1] * 2).weights, model.weights
    )
    monkeypatch.setattr(toxicity, "SHARD_CHARS", 300_000)
    sharded = train(spark, make_corpus(400, 0))
    texts = pa.array([row[1] for row in make_corpus(99, 4)])
    assert np.array_equal(sharded.vocabulary.ratios, model.vocabulary.ratios)
    assert np.abs(sharded.scores(texts) - model.scores(texts)).mean() < 0.02


def test_handles_edge_case_texts_duplicates_and_column_name_conflicts(spark, model):
    docs = table(
        spark,
        "text string, score string",
        [(text, "old") for text in EDGE_CASE_TEXTS] * 2,
    )
    scored = with_toxicity(docs, model)
    assert "Exchange" not in get_physical_plan(scored)
    empty_text_score = float(model.scores(pa.array([""]))[0])
    assert_rows_equal(
        scored, [(text, empty_text_score, 0) for text in EDGE_CASE_TEXTS] * 2
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([None, 7], 0.5), ([0] * 8, 0.1)]
)
def test_empty_invalid_or_single_class_labels_give_constant_score(spark, labels, score):
    trained = train(spark, [(n, f"text {n}", label) for n, label in enumerate(labels)])
    assert np.allclose(trained.scores(pa.array(["", "text 1"])), score)


def test_handles_training_texts_without_ngrams(spark):
    assert np.allclose(
        train(spark, [(1, None, 0), (2, "", 1)]).scores(pa.array(["abc"])), 0.5
    )


def load_labels_and_holdout_ids(data_dir):
    rows = pq.read_table(f"{data_dir}/labels.parquet")
    labels = dict(zip(rows["doc_id"].to_pylist(), rows["toxic"].to_pylist()))
    return labels, {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }


def test_held_out_accuracy_is_high(spark, sample_root):
    labels, holdout_ids = load_labels_and_holdout_ids(sample_root / "sf0.1")
    scores = jobs.toxicity_scores(spark, str(sample_root / "sf0.1")).collect()
    correct = [
        row.predicted == labels[row.doc_id]
        for row in scores
        if row.doc_id in holdout_ids
    ]
    assert np.mean(correct) >= 0.97


def test_held_out_labels_do_not_leak_into_training(spark, medium_dir, tmp_path):
    labels, holdout_ids = load_labels_and_holdout_ids(medium_dir)
    scores = jobs.toxicity_scores(spark, medium_dir).collect()
    assert {row.doc_id for row in scores if row.held_out} & set(labels) == holdout_ids

    flipped = [label ^ (doc_id in holdout_ids) for doc_id, label in labels.items()]
    pq.write_table(
        pa.table({"doc_id": [*labels], "toxic": flipped}), tmp_path / "labels.parquet"
    )
    pq.write_table(
        pq.read_table(f"{medium_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert_rows_equal(jobs.toxicity_scores(spark, str(tmp_path)), scores)

"""A toxicity classifier: a linear model over character n-grams scaled by naive Bayes ratios.

Each feature is an n-gram's damped count times its log-count ratio (Wang and Manning, *Baselines and
bigrams*, 2012). Statistically insignificant ratios are set to 0; otherwise noise from the many
benign n-grams in a long text would accumulate into false negatives or false positives. Spark counts
the n-grams and fits one logistic regression per shard, and the weights are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capweave.llm.batches import (
    apply_in_slices,
    broadcast_model,
    slice_bounds,
    struct_array,
    sanitize_text,
    with_struct_fields,
)
from capweave.llm.ngram_model import SparseMatrix, fit_logistic
from capweave.llm.training import sample_labelled_texts, sigmoid
from capweave.llm.words import GOLDEN_GAMMA
from capweave.sources.scratch import materialize, release

NGRAM_LENGTHS = (4, 5, 6, 7)
NGRAM_HASH_BITS = 50
SHARD_CHARS = 4_000_000
THRESHOLD = 0.3

# G-test significance threshold. About one n-gram in 9,000 reaches it by chance.
MIN_G_STATISTIC = 15.0
# Keep this many n-grams regardless of significance, so the model can learn from very few labels.
MIN_NGRAMS = 256
# In a text of n times this many characters, each occurrence has a weight of about 1 / sqrt(n).
REFERENCE_TEXT_LENGTH = 1000

_PREFILTER_BITS = 20
_AGGREGATION_RANGES = 32
# Fixed-point unit. Counts are summed as integers so the result is independent of summation order.
_COUNT_UNIT = 2.0**-16


@dataclass(frozen=True)
class Vocabulary:
    """The selected n-gram hashes, sorted ascending, and their log-count ratios."""

    grams: np.ndarray
    ratios: np.ndarray

    def features(self, texts: pa.Array) -> SparseMatrix:
        """Build one feature row per text: each n-gram's damped count times its ratio."""
        keys = [np.empty(0, np.int64)]
        for start, stop in slice_bounds(texts):
            text_ids, grams = hash_character_ngrams(texts[start:stop])
            candidates = np.flatnonzero(
                self._sieve[grams >> (NGRAM_HASH_BITS - _PREFILTER_BITS)]
            )
            columns = np.searchsorted(self.grams, grams[candidates], side="right") - 1
            in_vocab = self.grams[columns] == grams[candidates]
            keys.append(
                columns[in_vocab] * len(texts) + text_ids[candidates][in_vocab] + start
            )
        columns, rows, counts = _compute_damped_counts(np.concatenate(keys), texts)
        return SparseMatrix(
            rows, columns, counts * self.ratios[columns], (len(texts), len(self))
        )

    def __len__(self) -> int:
        return len(self.grams)

    @cached_property
    def _sieve(self) -> np.ndarray:
        """A bitmap of the vocabulary's hash prefixes, so most n-grams skip the binary search."""
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[self.grams >> (NGRAM_HASH_BITS - _PREFILTER_BITS)] = True
        return prefilter


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression with one weight per scaled vocabulary feature and a bias term."""

    vocabulary: Vocabulary
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        return sigmoid(self.vocabulary.features(texts).times(self.weights) + self.bias)


def hash_character_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every character n-gram.

    Texts are lowercased and padded with a space at each end. Control characters, including line
    feeds, are treated as spaces.
    """
    lowered = pc.utf8_lower(texts)
    padded = "".join(f" {text} " for text in lowered.to_pylist())
    code_points = np.maximum(np.frombuffer(padded.encode("utf-32-le"), "<u4"), ord(" "))
    text_ids = np.repeat(np.arange(len(texts)), pc.utf8_length(lowered).to_numpy() + 2)
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    results = []
    for length in range(1, max(NGRAM_LENGTHS) + 1):
        hashes = (hashes[:-1] + code_points[length - 1 :]) * GOLDEN_GAMMA
        if length in NGRAM_LENGTHS:
            start_text_ids = text_ids[: len(hashes)]
            same_text = start_text_ids == text_ids[length - 1 :]
            results.append(
                (
                    start_text_ids[same_text],
                    (hashes[same_text] >> (64 - NGRAM_HASH_BITS)).view(np.int64),
                )
            )
    return tuple(map(np.concatenate, zip(*results)))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_rows: int = 20_000,
    max_grams: int = 100_000,
    ridge: float = 1.0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Train a classifier for a 0/1 ``label`` on the full text of up to ``max_rows`` documents.

    The model has at most ``max_grams`` features. Training examples are deduplicated, and null or
    conflicting labels are ignored. If only one class is present, the model predicts a constant
    score near that class. With no labels, it predicts 0.5.
    """
    texts = sample_labelled_texts(docs, labels, label, max_rows, doc_id, text)
    sample = materialize(texts.distinct())
    n_rows, n_toxic, n_chars = sample.agg(
        F.count("*"), F.sum("label"), F.sum(F.length("text"))
    ).first()
    if not n_rows or n_toxic in (0, n_rows):
        empty_vocab = Vocabulary(np.empty(0, np.int64), np.empty(0))
        model = ToxicityModel(
            empty_vocab, np.empty(0), math.log1p(n_rows) * (1 if n_toxic else -1)
        )
    else:
        n_shards = n_chars // SHARD_CHARS + 1
        sharded_df = sample.withColumn(
            "shard", F.pmod(F.xxhash64("text"), F.lit(n_shards))
        )
        model = _fit_weights(
            sharded_df, _build_vocabulary(sharded_df, max_grams), ridge
        )
    release(sample)
    return model


def with_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Add the full text's toxicity ``score`` and ``predicted`` (1 if score >= threshold, else 0).

    Null text is scored as an empty string. All rows are preserved, including duplicates, and empty
    input gives empty output. Existing output columns are overwritten. No shuffle is required.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def predict(texts: pa.Array) -> pa.Array:
        scores = model_broadcast.value.scores(texts)
        return struct_array(
            score=scores, predicted=(scores >= threshold).astype(np.int32)
        )

    return with_struct_fields(
        docs,
        apply_in_slices(predict, "score double, predicted int", sanitize_text(text)),
    )


def _build_vocabulary(sharded_df: DataFrame, max_grams: int) -> Vocabulary:
    """Select the top n-grams by G statistic and compute their smoothed log-count ratios."""

    def count_ngrams(shard: pa.Table) -> pa.Table:
        texts = shard["text"].combine_chunks()
        labels = shard["label"].to_numpy()
        tables = []
        for start, stop in slice_bounds(texts):
            text_ids, grams = hash_character_ngrams(batch := texts[start:stop])
            grams, text_ids, damped_counts = _compute_damped_counts(
                grams * len(batch) + text_ids, batch
            )
            units = np.rint(damped_counts / _COUNT_UNIT).astype(np.int64)
            group_starts = np.flatnonzero(np.diff(grams, prepend=-1))
            totals, toxic = np.add.reduceat(
                [units, units * labels[start + text_ids]], group_starts, axis=1
            )
            tables.append(
                pa.table(
                    {
                        "gram": grams[group_starts],
                        "toxic": toxic,
                        "clean": totals - toxic,
                    }
                )
            )
        return pa.concat_tables(_sum_by_ngram(tables))

    schema = "gram bigint, toxic_sum bigint, clean_sum bigint"
    shard_counts = sharded_df.groupBy("shard").applyInArrow(count_ngrams, schema)
    sums = F.sum("toxic_sum").alias("toxic_sum"), F.sum("clean_sum").alias("clean_sum")
    counts = materialize(shard_counts.groupBy("gram").agg(*sums))
    total_toxic, total_clean = (1 + (total or 0) for total in counts.agg(*sums).first())
    prior = total_toxic / (total_toxic + total_clean)
    toxic = F.col("toxic_sum") * _COUNT_UNIT
    clean = F.col("clean_sum") * _COUNT_UNIT
    scored = counts.select(
        "gram",
        F.log((1 + toxic / prior) / (1 + clean / (1 - prior))).alias("ratio"),
        _g_statistic(toxic, clean, prior).alias("evidence"),
    )
    significant = scored.filter(F.col("evidence") >= MIN_G_STATISTIC)
    candidates, limit = (
        (significant, max_grams)
        if significant.count() >= MIN_NGRAMS
        else (scored, MIN_NGRAMS)
    )
    top_grams = candidates.orderBy(F.desc("evidence"), "gram").limit(
        min(limit, max_grams)
    )
    vocab_table = top_grams.toArrow().sort_by("gram")
    release(counts)
    return Vocabulary(vocab_table["gram"].to_numpy(), vocab_table["ratio"].to_numpy())


def _sum_by_ngram(tables: Sequence[pa.Table]) -> Iterator[pa.Table]:
    """Aggregate tables sorted by n-gram, one key range at a time to keep the hash table small."""
    bounds = np.linspace(0, 1 << NGRAM_HASH_BITS, _AGGREGATION_RANGES + 1).astype(
        np.int64
    )
    row_ranges = (
        pairwise(np.searchsorted(table["gram"].to_numpy(), bounds)) for table in tables
    )
    for ranges in zip(*row_ranges):
        rows = pa.concat_tables(
            table[start:stop] for table, (start, stop) in zip(tables, ranges)
        )
        by_gram = rows.group_by("gram", use_threads=False)
        yield by_gram.aggregate([("toxic", "sum"), ("clean", "sum")])


def _g_statistic(toxic: Column, clean: Column, prior: float) -> Column:
    """Compute the G statistic of an n-gram's class counts against the overall distribution."""
    cells = [(toxic, (toxic + clean) * prior), (clean, (toxic + clean) * (1 - prior))]
    return 2 * sum(
        F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)
        for observed, expected in cells
    )


def _fit_weights(
    sharded_df: DataFrame, vocabulary: Vocabulary, ridge: float
) -> ToxicityModel:
    vocab_broadcast = broadcast_model(sharded_df.sparkSession, vocabulary)

    def fit(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("text", "ascending"), ("label", "ascending")])
        matrix = vocab_broadcast.value.features(shard["text"].combine_chunks())
        coefs = np.append(*fit_logistic(matrix, shard["label"].to_numpy(), ridge))
        n_rows = np.full(len(coefs), len(shard))
        return pa.table(
            {"feature": np.arange(len(coefs)), "total": n_rows * coefs, "rows": n_rows}
        )

    fitted = sharded_df.groupBy("shard").applyInArrow(
        fit, "feature long, total double, rows long"
    )
    # Sum as decimals so the result is independent of shard order.
    mean = F.expr("double(sum(cast(total AS decimal(28, 9)))) / sum(rows) AS mean")
    coefs = (
        fitted.groupBy("feature")
        .agg(mean)
        .toArrow()
        .sort_by("feature")["mean"]
        .to_numpy()
    )
    return ToxicityModel(vocabulary, coefs[:-1], float(coefs[-1]))


def _compute_damped_counts(
    keys: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return n-grams, text indices and damped counts from ``gram * len(texts) + text_id`` keys."""
    keys, counts = np.unique(keys, return_counts=True)
    grams, text_ids = np.divmod(keys, len(texts))
    length_norms = np.sqrt(1 + pc.utf8_length(texts).to_numpy() / REFERENCE_TEXT_LENGTH)
    return grams, text_ids, np.log2(1 + counts / length_norms[text_ids])

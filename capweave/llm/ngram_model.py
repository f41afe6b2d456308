"""Logistic regression over hashed word and character n-grams, with calibrated probabilities.

The labelled sample is hash-partitioned into shards, a model is fitted per shard, and the weights
are averaged (Mann et al., *Efficient large-scale distributed training of conditional maximum
entropy models*, 2009). A fifth of the sample is held out for calibration by Platt scaling.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capweave.llm.batches import apply_in_slices, slice_bounds
from capweave.llm.training import sample_labelled_texts, sigmoid
from capweave.llm.words import GOLDEN_GAMMA, split_words
from capweave.sources.scratch import materialize, release

WORD_GRAMS = (1, 2)
CHARACTER_GRAMS = (2, 3)
FAMILY_BITS = 16
N_FEATURES = (len(WORD_GRAMS) + len(CHARACTER_GRAMS)) << FAMILY_BITS

SHARD_CHARS = 4_000_000
CALIBRATION_FOLDS = 5

# Weights are summed as integer multiples of this unit, so the result is independent of shard order.
_WEIGHT_UNIT = 2.0**-20


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per column."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the transpose by a vector with one weight per row."""
        return np.bincount(
            self.columns, self.values * weights[self.rows], self.shape[1]
        )


@dataclass(frozen=True)
class NgramModel:
    """Feature weights and ``bias``, plus the linear calibration from margins to log odds."""

    weights: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    offset: float = 0.0

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the uncalibrated log odds of label 1."""
        return ngram_features(texts).times(self.weights) + self.bias

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the calibrated probability of label 1."""
        return sigmoid(self.slope * self.margins(texts) + self.offset)


def ngram_features(texts: pa.Array) -> SparseMatrix:
    """Compute the square root of each hashed n-gram's relative frequency per text and family.

    A family is the n-grams of one type and length. Each has unit L2 norm regardless of text length.
    """
    parts = []
    for start, stop in slice_bounds(texts):
        batch = texts[start:stop]
        words = split_words(batch)
        code_points = np.frombuffer(
            "".join(batch.to_pylist()).encode("utf-32-le"), "<u4"
        )
        row_ids = np.repeat(np.arange(len(batch)), pc.utf8_length(batch).to_numpy())
        sequences = [(words.hashes(), words.owners)] * len(WORD_GRAMS)
        sequences += [(code_points.astype(np.uint64), row_ids)] * len(CHARACTER_GRAMS)
        for family, (sequence, ngram_size) in enumerate(
            zip(sequences, WORD_GRAMS + CHARACTER_GRAMS)
        ):
            rows, buckets, values = _family_features(*sequence, ngram_size)
            parts.append((rows + start, buckets + (family << FAMILY_BITS), values))
    return SparseMatrix(*map(np.concatenate, zip(*parts)), (len(texts), N_FEATURES))


def train_ngram_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 10_000,
    ridge: float = 0.5,
    doc_id: str = "doc_id",
    text: str = "text",
) -> NgramModel:
    """Train a classifier for a 0/1 ``label`` on the full text of up to ``max_rows`` labelled docs.

    If there are no valid labels, the model predicts a probability of 0.5 for every text.
    """
    sample = materialize(
        sample_labelled_texts(docs, labels, label, max_rows, doc_id, text)
    )
    # Split by text hash so that duplicates cannot leak from the training set into calibration.
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_FOLDS)) == 0
    model = _calibrate(
        _fit_in_shards(sample.filter(~is_holdout), ridge), sample.filter(is_holdout)
    )
    release(sample)
    return model


def fit_logistic(
    matrix: SparseMatrix,
    targets: np.ndarray,
    ridge: float,
    start: np.ndarray | float = 0.0,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias by minimising L2-regularised log loss, with base margins ``start``."""
    penalties = np.append(np.full(matrix.shape[1], ridge), 0.1 * ridge)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        margins = start + matrix.times(params) + params[-1]
        errors = sigmoid(margins) - targets
        log_loss = (np.logaddexp(0.0, margins) - targets * margins).sum()
        gradient = np.append(matrix.transposed_times(errors), errors.sum())
        return (
            log_loss + _dot(penalties * params, params) / 2,
            gradient + penalties * params,
        )

    solution = _minimise_lbfgs(loss_and_gradient, np.zeros(len(penalties)))
    return solution[:-1], float(solution[-1])


def _family_features(
    tokens: np.ndarray, row_ids: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n_windows = max(len(tokens) - ngram_size + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(ngram_size):
        hashes += tokens[offset : offset + n_windows]
        hashes *= GOLDEN_GAMMA
    buckets = (hashes >> np.uint64(64 - FAMILY_BITS)).astype(np.uint32)
    keys = row_ids[:n_windows].astype(np.uint32) << FAMILY_BITS | buckets
    keys, counts = np.unique(
        keys[row_ids[:n_windows] == row_ids[ngram_size - 1 :]], return_counts=True
    )
    rows, buckets = np.divmod(keys.astype(np.intp), 1 << FAMILY_BITS)
    return rows, buckets, np.sqrt(counts / np.bincount(rows, counts)[rows])


def _fit_in_shards(sample: DataFrame, ridge: float) -> NgramModel:
    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("text", "ascending"), ("label", "ascending")])
        matrix = ngram_features(shard["text"].combine_chunks())
        params = np.append(*fit_logistic(matrix, shard["label"].to_numpy(), ridge))
        units = np.rint(len(shard) * params / _WEIGHT_UNIT).astype(np.int64)
        return pa.table({"feature": np.flatnonzero(units), "units": units[units != 0]})

    n_rows, n_chars = sample.agg(F.count("*"), F.sum(F.length("text") + 1)).first()
    if not n_rows:
        return NgramModel(np.zeros(N_FEATURES))
    n_shards = math.ceil(n_chars / SHARD_CHARS)
    sharded = sample.withColumn("shard", F.pmod(F.hash("text"), F.lit(n_shards)))
    shard_params = sharded.groupBy("shard").applyInArrow(
        fit_shard, "feature bigint, units bigint"
    )
    totals = (
        shard_params.groupBy("feature").agg(F.sum("units").alias("units")).toArrow()
    )
    mean_params = np.zeros(N_FEATURES + 1)
    mean_params[totals["feature"].to_numpy()] = (
        totals["units"].to_numpy() * _WEIGHT_UNIT / n_rows
    )
    return NgramModel(mean_params[:-1], float(mean_params[-1]))


def _calibrate(model: NgramModel, holdout: DataFrame) -> NgramModel:
    """Apply Platt scaling, regularised towards the identity to avoid overfitting a small holdout."""
    margin = apply_in_slices(
        lambda texts: pa.array(model.margins(texts)), "double", "text"
    )
    rows = holdout.select(margin.alias("margin"), "label").toArrow()
    rows = rows.sort_by([("margin", "ascending"), ("label", "ascending")])
    margins = rows["margin"].to_numpy()
    labels = rows["label"].to_numpy()
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    matrix = SparseMatrix(
        np.arange(len(rows)), np.zeros(len(rows), int), margins, (len(rows), 1)
    )
    slope_delta, offset = fit_logistic(matrix, targets, ridge=2.0, start=margins)
    return replace(model, slope=1.0 + float(slope_delta[0]), offset=offset)


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int = 60,
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(maxlen=6)
    loss, gradient = objective(params)
    for _ in range(max_iter):
        if np.abs(gradient).max() < 1e-3:
            break
        direction, alphas = -gradient, []
        for step, grad_delta, curvature in reversed(history):
            alphas.append(_dot(step, direction) / curvature)
            direction = direction - alphas[-1] * grad_delta
        if history:
            direction = (
                direction * history[-1][2] / _dot(history[-1][1], history[-1][1])
            )
        for step, grad_delta, curvature in history:
            direction = direction + step * (
                alphas.pop() - _dot(grad_delta, direction) / curvature
            )
        while (trial := objective(params + direction))[0] > loss + 1e-4 * _dot(
            gradient, direction
        ):
            direction = direction / 2
        curvature = _dot(direction, trial[1] - gradient)
        if curvature <= 0:
            break
        history.append((direction, trial[1] - gradient, curvature))
        params, (loss, gradient) = params + direction, trial
    return params


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without BLAS, so it is single-threaded and sums in a fixed order."""
    return float((left * right).sum())

"""Quality classifier using histogram-based gradient-boosted trees over document statistics.

Spark computes features for a bounded sample of labelled documents, and the trees are fitted to that
small matrix on the driver. Trees are complete and stored in flat arrays, so inference is vectorised
across documents and trees, one level per step.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capweave.llm.batches import apply_in_slices, list_array, sanitize_text
from capweave.llm.text_statistics import FEATURES, build_feature_matrix
from capweave.llm.training import sample_labelled_texts, sigmoid

THRESHOLD = 0.3


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    ridge: float = 3.0
    min_gain: float = 2.0


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per row. Node ``n`` has children ``2n + 1`` and ``2n + 2``.

    A document takes the right branch if its feature value exceeds the node's threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    prior: float

    def probabilities(self, matrix: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of the feature matrix."""
        trees = np.arange(len(self.features))
        n_internal = self.features.shape[1]
        nodes = np.zeros((len(matrix), len(trees)), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(matrix, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(self.prior + self.leaves[trees, nodes - n_internal].sum(axis=1))

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each text."""
        return pa.array(self.probabilities(build_feature_matrix(texts)))


def train_quality_forest(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 20_000,
    boosting: BoostingParams = BoostingParams(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> Forest:
    """Train a classifier for a 0/1 ``label`` on at most ``max_rows`` labelled documents.

    Scores depend only on the text. If there are no usable labels, every text scores 0.5.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return list_array(
            build_feature_matrix(texts).ravel(), np.full(len(texts), len(FEATURES))
        )

    sample = sample_labelled_texts(docs, labels, label, max_rows, doc_id, text)
    table = sample.select(
        apply_in_slices(extract_features, "array<double>", "text").alias("x"), "label"
    ).toArrow()
    matrix = table["x"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    label_values = table["label"].to_numpy()
    # Floating-point sums are order-dependent, so sort to make training independent of partitioning.
    order = np.lexsort((label_values, *matrix.T))
    return fit_forest(matrix[order], label_values[order], boosting)


def with_quality_score(
    docs: DataFrame, forest: Forest, threshold: float = THRESHOLD, text: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, else 0).

    Existing columns with these names are overwritten. Null texts are scored as empty strings. No
    shuffle is needed. All rows are preserved, including duplicates, and empty input gives empty output.
    """
    scored = docs.withColumn(
        "score", apply_in_slices(forest.score, "double", sanitize_text(text))
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_predicted_quality(
    docs: DataFrame, forest: Forest, threshold: float = THRESHOLD, text: str = "text"
) -> DataFrame:
    """Return the rows for which ``with_quality_score`` predicts 1, with the schema unchanged."""
    return docs.filter(
        apply_in_slices(forest.score, "double", sanitize_text(text)) >= threshold
    )


def fit_forest(
    matrix: np.ndarray, labels: np.ndarray, boosting: BoostingParams = BoostingParams()
) -> Forest:
    """Fit trees by Newton boosting on the logistic loss, splitting on quantile bins."""
    prior = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    n_internal = 2**boosting.depth - 1
    n_trees = boosting.trees if len(labels) else 0
    features = np.zeros((n_trees, n_internal), np.intp)
    forest = Forest(
        features,
        np.zeros((n_trees, n_internal)),
        np.zeros((n_trees, n_internal + 1)),
        prior,
    )
    if not n_trees:
        return forest

    bin_edges = np.stack(
        [_compute_bin_edges(column, boosting.bins) for column in matrix.T]
    )
    binned = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, matrix.T)]
    )
    margins = np.full(len(labels), prior)
    row_indices = np.arange(len(labels))
    for tree in range(n_trees):
        probabilities = sigmoid(margins)
        derivatives = np.stack(
            [labels - probabilities, probabilities * (1.0 - probabilities)]
        )
        nodes = np.zeros(len(labels), np.intp)
        for n_nodes in 2 ** np.arange(boosting.depth):
            split_features, split_bins = _find_best_splits(
                binned, nodes, n_nodes, derivatives, boosting
            )
            forest.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = split_features
            forest.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = bin_edges[
                split_features, split_bins
            ]
            nodes = 2 * nodes + (
                binned[split_features[nodes], row_indices] > split_bins[nodes]
            )
        negative_gradient, hessian = (
            np.bincount(nodes, weights, n_internal + 1) for weights in derivatives
        )
        forest.leaves[tree] = (
            boosting.learning_rate * negative_gradient / (hessian + boosting.ridge)
        )
        margins += forest.leaves[tree, nodes]
    return forest


def _compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges, midway between each quantile and the next value. The last is infinite."""
    values = np.append(np.unique(column), np.inf)
    quantiles = np.quantile(column, np.arange(1, n_bins + 1) / n_bins, method="lower")
    return (quantiles + values[np.searchsorted(values, quantiles) + 1]) / 2


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    derivatives: np.ndarray,
    boosting: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best feature and highest left-branch bin. The final bin means no split."""
    histogram_indices = binned + nodes * boosting.bins
    size = n_nodes * boosting.bins
    histograms = np.array(
        [
            [np.bincount(row, weights, size) for row in histogram_indices]
            for weights in derivatives
        ]
    )
    left = histograms.reshape(2, len(binned), n_nodes, boosting.bins).cumsum(axis=-1)
    total = left[..., -1:]

    def score_node(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + boosting.ridge)

    gains = (
        (score_node(left) + score_node(total - left) - score_node(total))
        .transpose(1, 0, 2)
        .reshape(n_nodes, -1)
    )
    best = np.where(
        gains.max(axis=1) > boosting.min_gain, gains.argmax(axis=1), boosting.bins - 1
    )
    return np.divmod(best, boosting.bins)

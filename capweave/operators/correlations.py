"""Correlation matrices for wide tables, with pairwise deletion of nulls.

Each task aggregates its rows into matrices of pairwise counts, means and co-moments, mostly by
matrix multiplication. Only these are shuffled, one matrix row at a time, and merged following Chan,
Golub and LeVeque (1979). For k columns a task uses about 100 k² bytes, regardless of row count.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from capweave.functions.columns import quoted, sql_text
from capweave.operators.group_functions import merge_states

# Pickle this module by value so executors only need the third-party packages installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_CELLS = 1 << 20
# Recompute a pair in two passes if centring leaves at most this fraction of its sum of squares.
CANCELLATION_THRESHOLD = 1e-4


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], min_std: float = 0.0
) -> DataFrame:
    """Compute ``n_pairs`` and ``correlation`` per ordered column pair, where both are non-null.

    The correlation is null if either column is constant on those rows, or its sample standard
    deviation on them is below ``min_std``. Every pair gets a row, even if the input is empty.
    """
    n_cols = len(columns)
    names_sql = f"cast(array({', '.join(map(sql_text, columns))}) AS array<string>)"
    block_rows = max(BLOCK_CELLS // max(n_cols, 1), 1)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[0][start : start + block_rows]
            .flatten()
            .to_numpy(zero_copy_only=False)
            for batch in batches
            for start in range(0, len(batch), block_rows)
        )
        partials = (
            compute_co_moments(block.reshape(-1, n_cols)) for block in blocks if n_cols
        )
        moments = reduce(merge_co_moments, partials, np.zeros((6, n_cols, n_cols)))
        for i in np.flatnonzero(moments[0].any(axis=1)):
            yield pa.record_batch({"at": [i], "state": [pickle.dumps(moments[:, i])]})

    values_sql = ", ".join(f"double({quoted(name)})" for name in columns)
    vectors = df.selectExpr(f"cast(array({values_sql}) AS array<double>) AS numbers")
    matrix = merge_states(
        vectors.mapInArrow(aggregate_partition, "at bigint, state binary"),
        merge_co_moments,
        partial(_correlations_from_moments, min_std),
        StructType.fromDDL("n_pairs array<bigint>, correlation array<double>"),
    )
    full_matrix = df.sparkSession.range(n_cols).toDF("at").join(matrix, "at", "left")
    return full_matrix.select(
        "*", F.expr(f"posexplode({names_sql}) AS (other, series_b)")
    ).selectExpr(
        f"{names_sql}[int(at)] AS series_a",
        "series_b",
        "coalesce(n_pairs[other], 0) AS n_pairs",
        "correlation[other] AS correlation",
    )


def compute_co_moments(values: np.ndarray) -> np.ndarray:
    """Compute six matrices indexed by column pair (a, b), over the rows where neither is NaN.

    In order: count, mean of a, mean of b, sum of squared deviations of a, the same for b, and sum
    of products of deviations. For a constant column the mean is exact and deviations are exactly 0.
    """
    is_valid = ~np.isnan(values)
    mask = is_valid.astype(float)
    shift = np.nansum(values, axis=0) / np.maximum(is_valid.sum(axis=0), 1)
    shifted = np.where(is_valid, values - shift, 0)
    counts = mask.T @ mask
    sums = shifted.T @ mask
    raw_sum_sq = (shifted**2).T @ mask
    divisor = np.maximum(counts, 1)
    means = sums / divisor + shift[:, None]
    sum_sq = raw_sum_sq - sums**2 / divisor
    cross_products = shifted.T @ shifted - sums * sums.T / divisor
    moments = np.stack([counts, means, means.T, sum_sq, sum_sq.T, cross_products])

    unstable = (counts > 0) & (sum_sq <= CANCELLATION_THRESHOLD * raw_sum_sq)
    unstable = np.triu(unstable | unstable.T)
    for a in np.flatnonzero(unstable.any(axis=1)):
        cols = np.flatnonzero(unstable[a])
        rows = np.flatnonzero(is_valid[:, a])
        exact = _compute_two_pass_moments(values[rows, a], values[np.ix_(rows, cols)])
        moments[1:, a, cols], moments[1:, cols, a] = exact, exact[[1, 0, 3, 2, 4]]
    return moments


def merge_co_moments(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Merge two ``compute_co_moments`` results, or matching slices of them."""
    counts = one[0] + other[0]
    fraction = other[0] / np.maximum(counts, 1)
    delta_a = other[1] - one[1]
    delta_b = other[2] - one[2]
    weight = one[0] * fraction
    return np.stack(
        [
            counts,
            one[1] + fraction * delta_a,
            one[2] + fraction * delta_b,
            one[3] + other[3] + weight * delta_a**2,
            one[4] + other[4] + weight * delta_b**2,
            one[5] + other[5] + weight * (delta_a * delta_b),
        ]
    )


def _compute_two_pass_moments(
    column: np.ndarray, other_columns: np.ndarray
) -> np.ndarray:
    """Compute means, sums of squares and cross products of a NaN-free column with each other one."""
    is_valid = ~np.isnan(other_columns)
    first_valid = is_valid.argmax(axis=0)[None]

    def demean(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shift = np.take_along_axis(values, first_valid, axis=0)[0]
        mean = shift + np.mean(values - shift, axis=0, where=is_valid)
        return mean, np.where(is_valid, values - mean, 0)

    mean_a, a = demean(np.broadcast_to(column[:, None], is_valid.shape))
    mean_b, b = demean(other_columns)
    return np.stack(
        [mean_a, mean_b, (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)]
    )


def _correlations_from_moments(
    min_std: float, moments: np.ndarray
) -> dict[str, np.ndarray]:
    counts, _, _, sum_sq_a, sum_sq_b, cross_products = moments
    min_sum_sq = np.minimum(sum_sq_a, sum_sq_b)
    both_vary = (min_sum_sq > 0) & (min_sum_sq >= min_std**2 * (counts - 1))
    divisor = np.where(both_vary, np.sqrt(sum_sq_a) * np.sqrt(sum_sq_b), np.nan)
    return {
        "n_pairs": counts.astype(np.int64),
        "correlation": np.clip(cross_products / divisor, -1, 1),
    }

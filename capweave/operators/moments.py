"""A group summary for weighted moments and a row transform for z-scores.

Both also serve as examples for writing custom ones; see ``operators.group_functions``.
"""

from __future__ import annotations

import math
from typing import Any

import numpy as np
import pyarrow as pa

from capweave.operators.group_functions import GroupSummary, RowTransform

# Row count, total weight, mean, weighted sums of squared (M2) and cubed (M3) deviations, min, max.
Moments = tuple[int, float, float, float, float, float, float]


def weighted_moments(value: str, weight: str) -> GroupSummary[Moments | None]:
    """Build a summary of ``n_used`` and weighted ``mean``, standard ``deviation`` and ``skewness``.

    A row is used if it has a value and a positive weight. Standard deviation and skewness are null
    with fewer than two distinct values. Central moments are merged with Pébay's formulas (*Formulas
    for robust, one-pass parallel computation of covariances and arbitrary-order statistical
    moments*, 2008), which avoid the catastrophic cancellation of raw power sums.
    """

    def aggregate_batch(batch: pa.RecordBatch) -> Moments | None:
        values, weights = (
            batch[name].to_numpy(zero_copy_only=False) for name in (value, weight)
        )
        is_valid = (weights > 0) & ~np.isnan(values)
        values = values[is_valid]
        weights = weights[is_valid]
        if not len(values):
            return None
        total_weight = weights.sum()
        mean = weights @ values / total_weight
        deltas = values - mean
        stats = (
            total_weight,
            mean,
            weights @ deltas**2,
            weights @ deltas**3,
            values.min(),
            values.max(),
        )
        return len(values), *map(float, stats)

    def merge(left: Moments | None, right: Moments | None) -> Moments | None:
        if left is None or right is None:
            return left or right
        counts, weights, means, m2, m3, minima, maxima = zip(left, right)
        total_weight = sum(weights)
        delta = means[1] - means[0]
        left_frac = weights[0] / total_weight
        right_frac = weights[1] / total_weight
        m2_correction = total_weight * left_frac * right_frac * delta**2
        m3_correction = delta * (
            m2_correction * (left_frac - right_frac)
            + 3 * (left_frac * m2[1] - right_frac * m2[0])
        )
        moments = (
            means[0] + right_frac * delta,
            sum(m2) + m2_correction,
            sum(m3) + m3_correction,
        )
        return sum(counts), total_weight, *moments, min(minima), max(maxima)

    def finalize(moments: Moments | None) -> dict[str, Any]:
        if moments is None:
            return {"n_used": 0}
        count, total_weight, mean, m2, m3, min_value, max_value = moments
        stddev = math.sqrt(m2 / total_weight)
        if min_value == max_value or not stddev**3:
            return {"n_used": count, "mean": mean}
        skewness = m3 / total_weight / stddev**3
        return {
            "n_used": count,
            "mean": mean,
            "deviation": stddev,
            "skewness": skewness,
        }

    output_schema = "n_used bigint, mean double, deviation double, skewness double"
    return GroupSummary(
        [value, weight], output_schema, aggregate_batch, merge, finalize
    )


def standard_scores(value: str) -> RowTransform:
    """Build a transform that computes each row's z-score from its group's ``weighted_moments``."""
    skewness_col = f"{value}_skewness"
    score_col = f"{value}_score"

    def compute_scores(batch: pa.RecordBatch, stats: pa.RecordBatch) -> dict[str, Any]:
        columns = batch[value], stats["mean"], stats["deviation"]
        values, means, stddevs = (
            column.to_numpy(zero_copy_only=False) for column in columns
        )
        scores = (values - means) / stddevs
        return {
            "n_used": stats["n_used"],
            skewness_col: stats["skewness"],
            score_col: scores,
        }

    return RowTransform(
        [value],
        f"n_used bigint, {skewness_col} double, {score_col} double",
        compute_scores,
    )

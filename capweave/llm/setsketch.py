"""SetSketch for sets of 64-bit hashes, with maximum-likelihood Jaccard estimation.

See Ertl, *SetSketch: filling the gap between MinHash and HyperLogLog* (2021). Each element
generates exponentially spaced points and assigns them to registers. A register stores its minimum
point, quantized to a power of ``BASE``. The probability that two sets have equal values in a
register approximates their Jaccard similarity. The sketch of a union is the register-wise maximum.
"""

from __future__ import annotations

import math

import numpy as np

from capweave.llm.words import GOLDEN_GAMMA, mix64

# With this base and rate, two bytes per register cover sets of 1 to 1e18 elements.
BASE = 1.001
RATE = 20.0
REGISTER_TYPE = np.dtype("<u2")

_POINTS_PER_STEP = 1 << 16
_BISECTIONS = 30


def sketch_sets(
    elements: np.ndarray, set_ids: np.ndarray, n_sets: int, size: int
) -> np.ndarray:
    """Build one row of ``size`` registers per set; ``elements[i]`` belongs to set ``set_ids[i]``.

    Points are generated in ascending order, so an element is dropped once its points exceed every
    register minimum in its set. A set of n elements needs about n + size * log(size) points. The
    sketch of an empty set is all zeros.
    """
    minima = np.full((n_sets, size), np.inf)
    states = mix64(elements)
    last_points = np.zeros(len(elements))
    while len(states):
        n_draws = max(1, min(_POINTS_PER_STEP // len(states), 4 * size))
        next_states = (
            states + GOLDEN_GAMMA * np.arange(1, n_draws + 1, dtype=np.uint64)[:, None]
        )
        bits = mix64(next_states)
        points = -np.log(((bits >> np.uint64(20)).view(np.int64) + 0.5) * 2.0**-44)
        points[0] += last_points
        np.cumsum(points, axis=0, out=points)
        register_ids = (bits & np.uint64(0xFFFFF)).view(np.int64) * size >> 20
        np.minimum.at(
            minima.reshape(-1), (set_ids * size + register_ids).ravel(), points.ravel()
        )
        active = points[-1] < minima.max(axis=1)[set_ids]
        states = next_states[-1][active]
        last_points = points[-1][active]
        set_ids = set_ids[active]
    levels = np.floor(1.0 - np.log(minima / (size * RATE)) / math.log(BASE))
    return np.clip(levels, 0, np.iinfo(REGISTER_TYPE).max).astype(REGISTER_TYPE)


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair of sketches into the sketch of their union."""
    return np.maximum(left, right)


class SketchPairs:
    """Jaccard similarity estimator for pairs of sketches with known set cardinalities.

    The likelihood depends on how many registers are greater on the left, greater on the right, and
    equal. Using all three gives a tighter estimate than the fraction of equal registers alone.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> None:
        self._greater = (left > right).sum(axis=1)
        self._less = (left < right).sum(axis=1)
        self._equal = left.shape[1] - self._greater - self._less
        self._left = left_sizes / (left_sizes + right_sizes)
        self._right = 1.0 - self._left
        self._highest = np.minimum(self._left / self._right, self._right / self._left)

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return each pair's log-likelihood at the given similarity."""
        p_greater = _greater_register_probability(self._left - self._right * similarity)
        p_less = _greater_register_probability(self._right - self._left * similarity)
        probabilities = np.maximum(
            [p_greater, p_less, 1.0 - p_greater - p_less], 1e-300
        )
        return (np.log(probabilities) * [self._greater, self._less, self._equal]).sum(
            axis=0
        )

    def estimate(self) -> np.ndarray:
        """Estimate each pair's similarity by maximizing the concave log-likelihood by bisection."""
        low = np.zeros_like(self._highest)
        high = self._highest
        for _ in range(_BISECTIONS):
            mid, step = (low + high) / 2, (high - low) / 100
            increasing = self.log_likelihood(mid + step) > self.log_likelihood(
                mid - step
            )
            low = np.where(increasing, mid - step, low)
            high = np.where(increasing, high, mid + step)
        return (low + high) / 2

    def may_reach(self, similarity: float, miss_rate: float) -> np.ndarray:
        """Flag pairs that may reach ``similarity``; false negatives stay below ``miss_rate``."""
        estimates = self.estimate()
        log_ratio = self.log_likelihood(estimates) - self.log_likelihood(similarity)
        feasible = similarity <= self._highest + 1e-9
        return feasible & (
            (estimates >= similarity) | (log_ratio <= -math.log(miss_rate))
        )


def _greater_register_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return P(a set's register is greater), given the fraction of the union exclusive to it."""
    return -np.log1p(
        -np.maximum(exclusive_fraction, 0.0) * (BASE - 1.0) / BASE
    ) / math.log(BASE)

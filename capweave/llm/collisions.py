"""Approximate nearest neighbor search within a block of vectors, using LSH collision counting.

See Huang et al., *Query-aware locality-sensitive hashing for approximate nearest neighbor search*
(2015). Each random projection stores the vectors in a sorted array. A query centers a window on its
own projection in every array, and vectors that fall in enough windows are verified by exact
scoring. Widening the windows replaces rehashing at a larger radius (virtual rehashing), and only
newly covered entries are counted. An extra coordinate maps all vectors onto the unit sphere, where
the largest inner product corresponds to the smallest distance (Neyshabur and Srebro, 2015).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from statistics import NormalDist

import numpy as np

# Maximum number of runs per sorted array. Windows are rounded outwards to run boundaries.
_NUM_RUNS = 128
_INITIAL_RADIUS = 0.25
_MAX_RADIUS_GROWTH = 8.0
_PILOT_QUERIES = 16
_SMALL_BITMAP_COUNT = 16


@dataclass(frozen=True)
class LshConfig:
    """Configuration for the LSH index.

    A window extends ``half_width`` times the search radius on each side. A vector at that radius
    misses the collision threshold with probability ``miss_rate``, and closer ones far less often.
    Windows widen by at least a factor of ``growth``. For smaller radius increases they are left
    unchanged, and the threshold is lowered to maintain the miss rate.
    """

    projections: int = 320
    half_width: float = 1.25
    miss_rate: float = 0.05
    growth: float = 1.07
    seed: int = 0

    def collision_threshold(self, radius: float, window_radius: float) -> int:
        """Return the minimum number of collisions a vector needs in order to be verified."""
        p = 2 * NormalDist().cdf(window_radius / radius) - 1
        collision_dist = NormalDist(
            self.projections * p, (self.projections * p * (1 - p)) ** 0.5
        )
        return math.floor(collision_dist.inv_cdf(self.miss_rate))

    def next_radius(
        self, radius: float, window_radius: float, collisions: int
    ) -> float:
        """Return the next search radius, based on the distance implied by the collision count."""
        z_score = NormalDist().inv_cdf(
            0.5 + 0.5 * (collisions + 0.5) / (self.projections + 1)
        )
        return self.growth * min(
            max(window_radius / z_score, radius), _MAX_RADIUS_GROWTH * radius
        )


class SortedProjections:
    """One sorted array per projection, split into runs.

    Each run boundary stores a prefix bitmap of the vectors before it. A range lookup is the XOR of
    two bitmaps, so it processes 64 entries at a time regardless of the window width.
    """

    def __init__(self, projected: np.ndarray) -> None:
        n_arrays, self.size = projected.shape
        run_length = math.ceil(self.size / _NUM_RUNS)
        n_words = math.ceil(self.size / 64)
        starts = np.arange(0, self.size, run_length)
        ends = np.minimum(starts + run_length, self.size) - 1
        lows, highs = np.empty((2, n_arrays, len(starts)))
        bitmaps = np.zeros((n_arrays, len(starts) + 1, n_words), "<u8")
        next_boundary = np.arange(self.size) // run_length + 1
        for i, values in enumerate(projected):
            order = values.argsort()
            lows[i], highs[i] = values[order[starts]], values[order[ends]]
            bits = np.uint64(1) << (order % 64).astype(np.uint64)
            np.add.at(bitmaps[i].ravel(), next_boundary * n_words + order // 64, bits)
        self._before = np.bitwise_or.accumulate(bitmaps, axis=1, out=bitmaps).reshape(
            -1, n_words
        )
        self._buffers = np.empty((2, n_arrays, n_words), "<u8")

        # Offset the arrays into disjoint ranges and flatten them so one binary search covers all.
        self._edge = np.abs(projected).max() + 1
        self._each = np.arange(n_arrays)
        self._shifts = 2 * self._edge * self._each
        self._lows, self._highs = (
            (bound + self._shifts[:, None]).ravel() for bound in (lows, highs)
        )

    def between(self, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
        """Return one bitmap per array of the vectors in runs that overlap the given range.

        The result is a reused buffer and is only valid until the next call.
        """
        lows, highs = np.clip([lows, highs], -self._edge, self._edge) + self._shifts
        bounds = np.array(
            [self._lows.searchsorted(highs, "right"), self._highs.searchsorted(lows)]
        )
        in_range, below_range = self._before.take(
            bounds + self._each, 0, self._buffers, "clip"
        )
        in_range ^= below_range
        return in_range


class QueryWindows:
    """Tracks a query's window in each sorted array and the collision count of each vector."""

    def __init__(self, projections: SortedProjections, centres: np.ndarray) -> None:
        self._arrays, self._centres = projections, centres
        self._inside = np.zeros((len(centres), math.ceil(projections.size / 64)), "<u8")
        self.reach = 0.0
        self.collisions = np.zeros(projections.size, np.uint16)

    def widen(self, window_radius: float) -> None:
        """Extend each window to ``window_radius`` on both sides and count the new collisions."""
        added = self._arrays.between(
            self._centres - window_radius, self._centres + window_radius
        )
        added ^= self._inside
        self._inside |= added
        self.reach = window_radius
        self.collisions += _bit_counts(added)[: self._arrays.size]


@dataclass
class _SearchState:
    """Per-query state: the search radius, a mask of unverified vectors and the current top k."""

    query: np.ndarray
    norm: float
    radius: float
    unverified: np.ndarray
    best: np.ndarray = field(default_factory=lambda: np.empty(0, np.intp))
    scores: np.ndarray = field(default_factory=lambda: np.empty(0))


class CollisionIndex:
    """A collision-counting LSH index over one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, config: LshConfig) -> None:
        self._ids = ids
        self._vectors = vectors
        self._hashing = config
        norms = np.hypot.reduce(np.abs(vectors), axis=1)
        self._scale = norms.max()
        augmented = np.column_stack(
            [vectors / self._scale, np.sqrt(1 - (norms / self._scale) ** 2)]
        )
        rng = np.random.default_rng(config.seed)
        self._directions = rng.standard_normal((config.projections, augmented.shape[1]))
        self._arrays = SortedProjections(self._directions @ augmented.T)
        self.verified = 0

    def search(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray | float = -math.inf,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each query's id with its top ``k`` neighbor ids and scores, excluding self-matches.

        Results below the query's minimum score are dropped. A search stops once its radius covers
        that score or ``k`` verified vectors, since a single block may hold the entire global top k.
        The first few queries act as a pilot sample that sets the initial radius for the rest.
        """
        norms = np.hypot.reduce(np.abs(queries), axis=1)
        start_radius, radii = _INITIAL_RADIUS, []
        for query_id, query, norm, min_score in zip(
            ids, queries, norms, np.broadcast_to(min_scores, len(ids))
        ):
            max_distance = (
                self._distance(min_score, norm) if min_score > -math.inf else math.inf
            )
            radius = max(min(start_radius, max_distance), _INITIAL_RADIUS)
            state = _SearchState(query, norm, radius, self._ids != query_id)
            self._finish(state, k, max_distance)
            radii.append(state.radius)
            if len(radii) == _PILOT_QUERIES:
                start_radius = np.quantile(radii, 0.25)
            mask = state.scores >= min_score
            yield np.full(mask.sum(), query_id), self._ids[
                state.best[mask]
            ], state.scores[mask]

    def _finish(self, state: _SearchState, k: int, max_distance: float) -> None:
        """Widen the windows until done, verifying vectors that reach the collision threshold."""
        windows = QueryWindows(
            self._arrays, self._directions[:, :-1] @ (state.query / state.norm)
        )
        config = self._hashing
        candidates = state.unverified.copy()
        top_k = min(k, np.count_nonzero(candidates))
        while top_k:
            if (
                window_radius := config.half_width * state.radius
            ) > config.growth * windows.reach:
                windows.widen(window_radius)
            threshold = config.collision_threshold(state.radius, windows.reach)
            to_verify = state.unverified & (windows.collisions >= threshold)
            self._verify(state, np.flatnonzero(to_verify), k)
            if len(state.best) == top_k:
                max_distance = min(
                    max_distance, self._distance(state.scores[-1], state.norm)
                )
            if max_distance <= state.radius:
                return
            count = np.partition(
                windows.collisions[candidates].astype(np.int32), -top_k
            )[-top_k]
            next_radius = config.next_radius(state.radius, windows.reach, int(count))
            state.radius = min(next_radius, max_distance)

    def _verify(self, state: _SearchState, rows: np.ndarray, k: int) -> None:
        self.verified += len(rows)
        state.unverified[rows] = False
        # Use einsum: a matrix product may round identical vectors differently and break their tie.
        products = np.einsum("ij,j->i", self._vectors.take(rows, axis=0), state.query)
        scores = np.append(state.scores, products)
        rows = np.append(state.best, rows)
        if len(rows) > k:
            in_top_k = ~(scores < np.partition(scores, -k)[-k])
            rows, scores = rows[in_top_k], scores[in_top_k]
        order = np.lexsort((self._ids[rows], -scores))[:k]
        state.best, state.scores = rows[order], scores[order]

    def _distance(self, score: float, query_norm: float) -> float:
        """Convert an inner product score to the Euclidean distance between the unit vectors."""
        return math.sqrt(
            max(0.0, 2.0 - 2.0 * max(-1.0, score / query_norm / self._scale))
        )


def _bit_counts(bitmaps: np.ndarray) -> np.ndarray:
    """Count the rows in which each bit is set, using carry-save adders that overwrite the input."""
    carries = []
    while len(bitmaps) > _SMALL_BITMAP_COUNT:
        n_triples = len(bitmaps) // 3
        total, carry, other = bitmaps[-3 * n_triples :].reshape(3, n_triples, -1)
        carry ^= other
        other ^= total
        total ^= carry
        carry |= other
        carry ^= total
        carries.append(carry)
        bitmaps = bitmaps[: -2 * n_triples]
    bits = np.unpackbits(bitmaps.view(np.uint8), axis=1, bitorder="little")
    counts = bits.sum(axis=0, dtype=np.uint8).astype(np.uint16)
    return counts + 2 * _bit_counts(np.concatenate(carries)) if carries else counts

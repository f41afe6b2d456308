"""Compute per-source targets and fill them at minimum cost when sources share documents.

A *combination* is a set of sources. Its capacity is the total size of the documents that belong to
exactly those sources. This module only needs these totals, not the documents themselves.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable, Mapping
from fractions import Fraction

Source = str | None
SourceCombination = tuple[Source, ...]

# Segments per epoch in the piecewise-linear approximation of repetition cost (quadratic in epochs).
STEPS_PER_EPOCH = 16


def sort_sources(sources: Iterable[Source]) -> list[Source]:
    """Sort sources by code point, with nulls last."""
    return sorted(sources, key=lambda source: (source is None, source))


def compute_source_sizes(
    capacities: Mapping[SourceCombination, int],
) -> dict[Source, int]:
    """Return each source's size, counting a shared document in full for each of its sources."""
    sizes: dict[Source, int] = defaultdict(int)
    for combination, capacity in capacities.items():
        for source in combination:
            sizes[source] += capacity
    return {source: sizes[source] for source in sort_sources(sizes)}


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: int,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, capping sources at ``max_epochs`` and redistributing the excess.

    A source without a weight gets a target of zero.
    """
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    positive_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        fair_share = remaining * positive_weights[source] / remaining_weight
        targets[source] = min(fair_share, Fraction(max_epochs * sizes[source]))
        remaining = remaining - targets[source]
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


def solve_min_cost_flow(
    capacities: Mapping[SourceCombination, int],
    quotas: Mapping[Source, int],
    max_epochs: int,
) -> dict[SourceCombination, dict[Source, int]]:
    """Compute a minimum-cost maximum flow from source combinations to source quotas.

    Uses successive shortest paths. Only drawing from a combination has a cost, which increases with
    each repetition step. The shortest path therefore starts at a combination on the lowest step
    that can still reach an unfilled quota, rerouting other combinations' flows if necessary.
    """
    active = sorted(
        capacities, key=lambda combination: (len(combination), repr(combination))
    )
    network = _ResidualNetwork(quotas)
    outflows = dict.fromkeys(active, 0)
    for step in range(1, max_epochs * STEPS_PER_EPOCH + 1):
        unblocked = []
        for combination in active:
            limit = (
                capacities[combination] * step + STEPS_PER_EPOCH // 2
            ) // STEPS_PER_EPOCH
            while outflows[combination] < limit and (
                pushed := network.push(combination, limit - outflows[combination])
            ):
                outflows[combination] += pushed
            if outflows[combination] == limit:
                unblocked.append(combination)
        active = unblocked
    return {
        combination: {
            source: network.inflows[source].get(combination, 0)
            for source in combination
        }
        for combination in outflows
    }


class _ResidualNetwork:
    """The residual network between source combinations and sources."""

    def __init__(self, quotas: Mapping[Source, int]) -> None:
        self.open = dict(quotas)
        self.inflows: dict[Source, dict[SourceCombination, int]] = {
            source: {} for source in quotas
        }
        self._dead_ends: set[Source] = set()

    def push(self, start: SourceCombination, limit: int) -> int:
        """Push up to ``limit`` along one augmenting path and return the amount pushed."""
        path = self._path(start)
        if not path:
            return 0
        reverse_arcs = [
            (combination, source)
            for (_, source), (combination, _) in zip(path, path[1:])
        ]
        end = path[-1][1]
        amount = min(
            limit,
            self.open[end],
            *(self.inflows[s][combination] for combination, s in reverse_arcs),
        )
        for combination, source in path:
            self.inflows[source][combination] = (
                self.inflows[source].get(combination, 0) + amount
            )
        for combination, source in reverse_arcs:
            self.inflows[source][combination] -= amount
        self.open[end] -= amount
        return amount

    def _path(self, start: SourceCombination) -> list[tuple[SourceCombination, Source]]:
        """Find an augmenting path by breadth-first search and return its forward arcs.

        Each combination after the first reroutes flow away from the previous arc's source.
        """
        queue, visited = deque([(start, [])]), set()
        while queue:
            combination, path = queue.popleft()
            for source in combination:
                if source in visited or source in self._dead_ends:
                    continue
                visited.add(source)
                extended_path = [*path, (combination, source)]
                if self.open[source] > 0:
                    return extended_path
                queue += [
                    (neighbour, extended_path)
                    for neighbour, flow in self.inflows[source].items()
                    if flow
                ]
        self._dead_ends |= visited
        return []

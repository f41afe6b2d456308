"""Simple tree matching (Yang, *Identifying syntactic differences between two programs*, 1991).

A *shape* is a tree without its text, serialized as each node's label and child count in document
order. Matching is exact for trees of any depth and width.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import xxhash


def stable_hash(text: str) -> int:
    """Return a 63-bit hash that is deterministic across processes."""
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


class TreeMatcher:
    """Matches shapes. Identical subtrees share an id, so each pair is compared only once."""

    def __init__(self) -> None:
        self._numbers: dict[tuple[str, tuple[int, ...]], int] = {}
        self._labels: list[str] = []
        self._children: list[tuple[int, ...]] = []
        self._sizes: list[int] = []
        self._scores: dict[tuple[int, int], int] = {}

    def add(self, shape: str) -> int:
        """Register a shape and return its tree id."""
        stack: list[int] = []
        for node in reversed(shape.split(" ")):
            label, _, child_count = node.rpartition(":")
            key = label, tuple(stack.pop() for _ in range(int(child_count)))
            if key not in self._numbers:
                self._numbers[key] = len(self._labels)
                self._labels.append(label)
                self._children.append(key[1])
                self._sizes.append(1 + sum(self._sizes[child] for child in key[1]))
            stack.append(self._numbers[key])
        return stack[0]

    def match(self, left: int, right: int) -> int:
        """Return the maximum number of nodes that match by label, preserving order and ancestry."""
        stack = [(left, right)]
        while stack:
            if self._score(*stack[-1]) is not None:
                stack.pop()
                continue
            identical, left_rest, right_rest = self._trimmed(*stack[-1])
            pairs = (
                (a, b)
                for a in set(left_rest.values())
                for b in set(right_rest.values())
            )
            if unscored := [pair for pair in pairs if self._score(*pair) is None]:
                stack += unscored
                continue
            identical_score = sum(
                self._sizes[self._children[stack[-1][0]][idx]] for idx in identical
            )
            rest_score = self._best_by_prefix(
                [*left_rest.values()], [*right_rest.values()]
            )[-1]
            self._scores[stack.pop()] = 1 + identical_score + int(rest_score)
        return self._score(left, right)

    def similarity(self, left: int, right: int) -> float:
        """Return the fraction of the smaller tree's nodes that match."""
        return self.match(left, right) / min(self._sizes[left], self._sizes[right])

    def slots(self, tree: int, template: int) -> list[int]:
        """Return a slot hash for each node in document order. Aligned nodes share a slot.

        Nodes missing from the template share a slot if they have the same label and parent slot.
        """
        slot_hashes = []
        stack = [(tree, template if self.match(tree, template) else None, 0)]
        while stack:
            node, template_node, slot = stack.pop()
            slot_hashes.append(slot)
            alignment = (
                {}
                if template_node is None
                else self._paired_children(node, template_node)
            )
            for idx, child in reversed(list(enumerate(self._children[node]))):
                template_child = (
                    self._children[template_node][alignment[idx]]
                    if idx in alignment
                    else None
                )
                slot_key = alignment.get(idx, self._labels[child])
                stack.append((child, template_child, stable_hash(f"{slot} {slot_key}")))
        return slot_hashes

    def _score(self, left: int, right: int) -> int | None:
        if left == right:
            return self._sizes[left]
        return (
            self._scores.get((left, right))
            if self._labels[left] == self._labels[right]
            else 0
        )

    def _trimmed(self, left: int, right: int) -> tuple[dict[int, int], ...]:
        """Pair the children's common prefix and suffix, preserving optimality, and list the rest."""
        left_rest = dict(enumerate(self._children[left]))
        right_rest = dict(enumerate(self._children[right]))
        identical: dict[int, int] = {}
        for direction in (iter, reversed):
            for left_idx, right_idx in list(
                zip(direction(left_rest), direction(right_rest))
            ):
                if left_rest[left_idx] != right_rest[right_idx]:
                    break
                identical[left_idx] = right_idx
                del left_rest[left_idx], right_rest[right_idx]
        return identical, left_rest, right_rest

    def _paired_children(self, left: int, right: int) -> dict[int, int]:
        identical, left_rest, right_rest = self._trimmed(left, right)
        return identical | dict(
            self._best_pairs([*left_rest.items()], [*right_rest.items()])
        )

    def _best_by_prefix(
        self, left_ids: Sequence[int], right_ids: Sequence[int]
    ) -> np.ndarray:
        """Return the best score of ``left_ids`` against each prefix of ``right_ids``, empty first."""
        best = np.zeros(len(right_ids) + 1, np.int64)
        unique_ids, inverse = np.unique(np.array(right_ids, int), return_inverse=True)
        for left in left_ids:
            scores = np.array(
                [self._score(left, right) for right in unique_ids.tolist()], np.int64
            )
            best[1:] = np.maximum.accumulate(
                np.maximum(best[1:], best[:-1] + scores[inverse])
            )
        return best

    def _best_pairs(
        self, left: Sequence[tuple[int, int]], right: Sequence[tuple[int, int]]
    ) -> Iterator[tuple[int, int]]:
        """Yield the index pairs of an optimal matching, using linear memory (Hirschberg, 1975)."""
        if len(left) == 1 and right:
            [(left_idx, tree)] = left
            right_idx, best_match = max(
                right, key=lambda sibling: self._score(tree, sibling[1])
            )
            if self._score(tree, best_match):
                yield left_idx, right_idx
        elif left and right:
            mid, (left_ids, right_ids) = len(left) // 2, (
                [tree for _, tree in side] for side in (left, right)
            )
            forward = self._best_by_prefix(left_ids[:mid], right_ids)
            backward = self._best_by_prefix(left_ids[mid:][::-1], right_ids[::-1])
            split = int(np.argmax(forward + backward[::-1]))
            yield from self._best_pairs(left[:mid], right[:split])
            yield from self._best_pairs(left[mid:], right[split:])

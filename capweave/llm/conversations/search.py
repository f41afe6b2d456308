"""Find the minimum-cost edits that make turns alternate, using iterative-deepening A* (IDA*).

A segment is encoded as two strings with one character per row: role initials and fault codes. A
repaired conversation is either empty or an optional system turn followed by user/assistant pairs.
The edit operations are Delete, Insert, Keep and Rerole; an edit script is a string of their initials.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

SOUND, BLANK, DUPLICATE, TRUNCATED = "-bdt"

# Conversation states: no turns emitted yet, the role of the last emitted turn, or finished.
OPENING, SYSTEM, USER, ASSISTANT, CLOSED = "osuac"
OPEN_STATES = (OPENING, SYSTEM, USER, ASSISTANT)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. ``truncated`` is the penalty for retaining a truncated row."""

    delete: int = 4
    insert: int = 3
    rerole: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.delete, self.insert, self.rerole) <= 0 or self.truncated < 0:
            raise ValueError("every edit must cost something")


class Edit(NamedTuple):
    """A single edit: its operation letter, cost, rows consumed so far and resulting state."""

    letter: str
    cost: int
    row: int
    state: str


class EditPath(NamedTuple):
    """A minimum-cost path through one or more segments, with the state at each boundary."""

    cost: int
    states: str


class Segment:
    """Consecutive rows of one conversation."""

    def __init__(self, initials: str, faults: str, costs: EditCosts) -> None:
        self.initials = initials
        self.faults = faults
        self.costs = costs
        self.estimates = self._lower_bounds()

    def repair(self, start: str = OPENING, goal: str = CLOSED) -> list[Edit] | None:
        """Return the minimum-cost edits from ``start`` to ``goal``, breaking ties in ASCII order.

        Each iteration runs a depth-first search, in edit-letter order, for a path within the bound.
        On failure, a transposition table stores a lower bound on the remaining cost from that row
        and state. This prunes later visits, and the root's entry is the next iteration's bound.
        """
        cost_to_go: dict[tuple[int, str], float] = {}
        bound = self.estimates[0]
        while bound < math.inf:
            if (path := self._first_within(bound, start, goal, cost_to_go)) is not None:
                return path
            bound = cost_to_go[0, start]
        return None

    def routes(self, starts: Sequence[str], goals: Sequence[str]) -> list[EditPath]:
        """Return the optimal path for each feasible start/goal pair, sorted by edit script."""
        state_pairs = (start + goal for start in starts for goal in goals)
        repairs = {
            states: edits
            for states in state_pairs
            if (edits := self.repair(*states)) is not None
        }
        sorted_pairs = sorted(repairs, key=lambda states: script(repairs[states]))
        return [
            EditPath(sum(edit.cost for edit in repairs[states]), states)
            for states in sorted_pairs
        ]

    def _first_within(
        self,
        bound: float,
        start: str,
        goal: str,
        cost_to_go: dict[tuple[int, str], float],
    ) -> list[Edit] | None:
        accepting_states = (OPENING, ASSISTANT) if goal == CLOSED else (goal,)
        path, path_cost = [Edit("", 0, 0, start)], 0
        pending_edits = [self._edits(0, start, goal)]
        min_costs = [math.inf]
        while path:
            if path[-1].row == len(self.faults) and path[-1].state in accepting_states:
                return path[1:]
            for edit in pending_edits[-1]:
                estimate = edit.cost + cost_to_go.get(
                    (edit.row, edit.state), self.estimates[edit.row]
                )
                if path_cost + estimate <= bound:
                    path.append(edit)
                    pending_edits.append(self._edits(edit.row, edit.state, goal))
                    min_costs.append(math.inf)
                    path_cost += edit.cost
                    break
                min_costs[-1] = min(min_costs[-1], estimate)
            else:
                failed, _ = path.pop(), pending_edits.pop()
                cost_to_go[failed.row, failed.state] = remaining_cost = min_costs.pop()
                path_cost -= failed.cost
                if min_costs:
                    min_costs[-1] = min(min_costs[-1], failed.cost + remaining_cost)
        return None

    def _edits(self, row: int, state: str, goal: str) -> Iterator[Edit]:
        """Yield the edits that keep the goal reachable, in edit-letter order.

        A turn inserted between two segments belongs to the later one. This keeps edit scripts
        prefix-free, so concatenated scripts sort in the same order as their components.
        """
        expected_role = ASSISTANT if state == USER else USER
        has_row = row < len(self.faults)
        allows_dialogue = goal not in (OPENING, SYSTEM)
        if has_row:
            yield Edit("D", self.costs.delete, row + 1, state)
        if allows_dialogue and (has_row or goal == CLOSED):
            yield Edit("I", self.costs.insert, row, expected_role)
        if has_row and self.faults[row] in (SOUND, TRUNCATED):
            initial = self.initials[row]
            penalty = self._surcharge(row)
            is_system_prompt = (
                initial == SYSTEM and state == OPENING and goal != OPENING
            )
            if is_system_prompt or (allows_dialogue and initial == expected_role):
                yield Edit("K", penalty, row + 1, initial)
            if allows_dialogue and initial != expected_role:
                yield Edit("R", penalty + self.costs.rerole, row + 1, expected_role)

    def _lower_bounds(self) -> list[int]:
        """Compute the admissible heuristic: a lower bound on the repair cost from each row onward.

        The bound sums each row's minimum cost in isolation and the minimum cost of resolving
        adjacent usable rows with the same role, counted over disjoint pairs.
        """
        costs = self.costs
        bounds = [0] * (len(self.faults) + 1)
        unpaired_role, unpaired_extra_cost = None, 0
        for row in reversed(range(len(self.faults))):
            if self.faults[row] in (BLANK, DUPLICATE):
                bounds[row] = bounds[row + 1] + costs.delete
                continue
            initial = self.initials[row]
            penalty = self._surcharge(row)
            change_cost = min(costs.delete, penalty + costs.rerole)
            base_cost = (
                min(change_cost, penalty)
                if initial in (SYSTEM, USER, ASSISTANT)
                else change_cost
            )
            bounds[row] = bounds[row + 1] + base_cost
            if initial == unpaired_role:
                bounds[row] += min(
                    costs.insert, change_cost - base_cost, unpaired_extra_cost
                )
                unpaired_role = None
            else:
                unpaired_role = initial
                unpaired_extra_cost = change_cost - base_cost
        return bounds

    def _surcharge(self, row: int) -> int:
        return self.costs.truncated if self.faults[row] == TRUNCATED else 0


def script(edits: Sequence[Edit]) -> str:
    """Return the edit script, with one letter per edit."""
    return "".join(edit.letter for edit in edits)


def join_routes(parts: Sequence[Sequence[EditPath]]) -> list[EditPath]:
    """Merge the optimal paths of consecutive segments. Input and output are sorted by edit script."""
    merged = [EditPath(0, start) for start in OPEN_STATES]
    for paths in parts:
        candidates = [
            EditPath(prefix.cost + path.cost, prefix.states + path.states[-1])
            for prefix in merged
            for path in paths
            if path.states[0] == prefix.states[-1]
        ]
        best: dict[tuple[str, str], EditPath] = {}
        for path in sorted(candidates, key=lambda path: path.cost):
            best.setdefault((path.states[0], path.states[-1]), path)
        merged = [
            path for path in candidates if best[path.states[0], path.states[-1]] is path
        ]
    return merged

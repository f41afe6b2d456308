"""Synthetic chat turns and reference repair implementations with no heuristic search or pruning."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from itertools import pairwise, product

WHITESPACE = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}


def random_chats(count: int, max_turns: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 3 + ["system", "tool", "agent", "", None]
    texts = ["Yes.", "Why?\n", "cut", "Well, é", " ", "", None]
    return [
        (
            conv_id,
            rng.choice([turn, turn, turn, 2 * turn, None]),
            rng.choice(roles),
            rng.choice(
                [rng.choice(texts), f"Line {turn}!", f"Line {turn}!", f"Line {turn}"]
            ),
        )
        for conv_id in range(count)
        for turn in range(rng.randint(1, max_turns))
    ]


def detect_faults(messages: list[tuple[str, str]]) -> str:
    return "".join(
        (
            "b"
            if not text.strip(WHITESPACE)
            else (
                "d"
                if (role, text) in messages[:i]
                else "-t"[text.rstrip(WHITESPACE)[-1] not in ".!?"]
            )
        )
        for i, (role, text) in enumerate(messages)
    )


def brute_force_edit_script(role_codes: str, faults: str) -> tuple[int, str]:
    """Find the cheapest script by trying every edit per turn and up to two insertions per gap."""
    insert_options = [
        (3 * len(inserted), "I" * len(inserted), inserted)
        for inserted in ("", "u", "a", "ua")
    ]
    choices = [insert_options]
    for role_code, fault in zip(role_codes, faults):
        penalty = 3 * (fault == "t")
        retain_options = [
            (penalty, "K", role_code),
            (penalty + 3, "R", "u"),
            (penalty + 3, "R", "a"),
        ]
        choices += [
            [(4, "D", ""), *(retain_options if fault in "-t" else [])],
            insert_options,
        ]
    candidates = (tuple(zip(*edits)) for edits in product(*choices))
    return min(
        (sum(costs), "".join(ops))
        for costs, ops, roles in candidates
        if re.fullmatch("(s?(ua)+)?", "".join(roles))
    )


def reference_repair(
    messages: list[tuple[str, str]], faults: str
) -> tuple[int, str, tuple[str, ...]]:
    """Return the cost, edit script and output lines of the optimal repair.

    Uses dynamic programming over every conversation suffix and preceding role.
    """
    best = {
        "": (0, "", ()),
        "a": (0, "", ()),
        "u": (3, "I", ("assistant:",)),
        "s": (6, "II", ("user:", "assistant:")),
    }

    def prepend_edit(cost, op, lines, suffix):
        return cost + suffix[0], op + suffix[1], (*lines, *suffix[2])

    def next_role(prev):
        return "a" if prev == "u" else "u"

    for (role, text), fault in reversed(list(zip(messages, faults))):
        penalty, suffix_best = 3 * (fault == "t"), best
        best = {
            prev: prepend_edit(4, "D", (), suffix_best[prev]) for prev in suffix_best
        }
        for prev in suffix_best if fault in "-t" else ():
            options = [
                prepend_edit(
                    penalty + 3,
                    "R",
                    [f"{ROLES[next_role(prev)]}:{text}"],
                    suffix_best[next_role(prev)],
                )
            ]
            if role[:1] == next_role(prev) or (role[:1], prev) == ("s", ""):
                options.append(
                    prepend_edit(
                        penalty, "K", [f"{role}:{text}"], suffix_best[role[:1]]
                    )
                )
            best[prev] = min(best[prev], *options)
        for prev in [*suffix_best] * 3:
            best[prev] = min(
                best[prev],
                prepend_edit(
                    3, "I", [f"{ROLES[next_role(prev)]}:"], best[next_role(prev)]
                ),
            )
    return best[""]


def expected_report(rows) -> list[tuple]:
    chats = defaultdict(list)
    for conv_id, turn, role, text in rows:
        chats[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    report = []
    for conv_id, chat in chats.items():
        messages = [row[2:] for row in sorted(chat)]
        turns = {row[1] for row in chat if row[0]}
        faults = detect_faults(messages)
        cost, edit_script, lines = reference_repair(messages, faults)
        transitions = (
            first[0][:1] + second[0][:1] for first, second in pairwise(messages)
        )
        report.append(
            (
                conv_id,
                max(turns) - min(turns) + 1 - len(turns) if turns else 0,
                *map(faults.count, "bdt"),
                sum(transition not in ("su", "ua", "au") for transition in transitions),
                cost,
                edit_script,
                hashlib.sha256("\n".join(lines).encode()).hexdigest(),
            )
        )
    return report

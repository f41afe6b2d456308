"""Repair conversations and report the issues found in each.

The search only receives two characters per row, a role initial and a fault code; Spark applies the
edits to the text. Long conversations are split into pieces, and each piece is searched for every
pair of start and end states. A tree reduction with bounded fan-in merges those paths, then passes
the globally optimal boundary states back to each piece, so splitting does not affect the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import groupby, pairwise
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from capweave.functions.columns import ColumnOrName
from capweave.llm.batches import apply_in_slices, with_struct_fields
from capweave.llm.conversations import pieces, search
from capweave.llm.conversations.search import (
    CLOSED,
    OPENING,
    EditCosts,
    EditPath,
    Segment,
)
from capweave.operators.joins import join_null_safe
from capweave.sources.scratch import materialize

MAX_PIECE_WEIGHT = 512
FAULTS = {
    "blank": search.BLANK,
    "duplicate": search.DUPLICATE,
    "truncated": search.TRUNCATED,
}
# Allowed transitions between consecutive roles, as pairs of role initials.
VALID_TRANSITIONS = ("su", "ua", "au")

_PIECE_KEYS = ["conv_id", "piece"]
_PATHS_SCHEMA = "array<struct<cost: bigint, states: string>>"
_REPAIR_SCHEMA = """struct<
    illegal: bigint, cost: bigint, audit: string, plan: array<struct<row: int, role: string>>
>"""


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    piece_weight: int = MAX_PIECE_WEIGHT,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Repair each conversation into an optional system turn followed by user/assistant pairs.

    Returns one row per ``conv_id`` and ``piece``: the repaired ``turns`` (role and text), the edit
    ``cost``, the edit script as ``audit``, and fault counts. A conversation of up to
    ``piece_weight`` rows (fewer if the texts are long) is a single piece, flagged as ``whole``.

    Roles are identified by their first character. A row's fault is the first that applies of
    ``blank`` (whitespace only), ``duplicate`` (same role and text as an earlier row) and
    ``truncated`` (does not end in a period, ``!`` or ``?``). Blank and duplicate rows are always
    deleted. ``illegal`` counts invalid role transitions between adjacent rows. Ties in cost are
    broken by the lexicographically smallest ``audit``.

    Rows are ordered by turn (nulls first), then role and text, so a repeated row is a duplicate. A
    null role or text is treated as empty. Rows with a null id form one conversation. Other columns
    are ignored, and empty input produces empty output.
    """
    if piece_weight < 2:
        raise ValueError("a piece must have room for two rows")
    weighted_turns = pieces.select_weighted_turns(turns, conv_id, turn, role, text)
    short_convs, long_convs = pieces.split_off_long_conversations(
        weighted_turns, piece_weight
    )
    single_pieces = pieces.build_single_pieces(short_convs).withColumn(
        "ends", F.lit(OPENING + CLOSED)
    )
    repaired = _repair_pieces(single_pieces, costs, whole=True)
    if long_convs is None:
        return repaired
    pieces_df = pieces.split_into_pieces(long_convs, piece_weight)
    boundaries = _choose_boundary_states(
        _with_best_paths(pieces_df, costs),
        pieces_df.agg(F.max("piece")).first()[0],
        piece_weight,
    )
    return repaired.union(
        _repair_pieces(
            join_null_safe(pieces_df, boundaries, _PIECE_KEYS, "inner"),
            costs,
            whole=False,
        )
    )


def repair_report(repaired: DataFrame) -> DataFrame:
    """Summarize ``repair_conversations`` output as one row per conversation, with a transcript hash.

    ``gaps`` counts the turn numbers missing between the minimum and maximum turn. The transcript
    consists of the repaired ``role:text`` lines. SHA-256 must be computed sequentially, so the
    pieces of a long conversation stream through one task, which buffers only the ``audit``.
    """
    lines = F.expr("transform(turns, it -> concat(it.role, ':', it.text))")
    transcripts = repaired.withColumn("transcript", F.array_join(lines, "\n")).drop(
        "turns"
    )
    report = transcripts.where("whole").select(
        "conv_id",
        F.expr("coalesce(last_turn - first_turn + 1 - n_turns, 0) AS gaps"),
        *FAULTS,
        "illegal",
        "cost",
        "audit",
        F.sha2("transcript", 256).alias("repaired_sha256"),
    )
    schema = to_arrow_schema(report.schema)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, piece_rows in groupby(rows, lambda row: row["conv_id"]):
            yield pa.RecordBatch.from_pylist([_aggregate_pieces(piece_rows)], schema)

    sorted_pieces = (
        transcripts.where("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions(*_PIECE_KEYS)
    )
    return report.union(sorted_pieces.mapInArrow(aggregate_partition, report.schema))


def _repair_pieces(pieces_df: DataFrame, costs: EditCosts, whole: bool) -> DataFrame:
    """Find and apply the minimum-cost edits between each piece's boundary states (``ends``)."""

    def plan_repair(initials: str, faults: str, boundary_states: str) -> tuple:
        edits = Segment(initials, faults, costs).repair(*boundary_states)
        plan = [
            (
                None if edit.letter == "I" else edit.row - 1,
                None if edit.letter == "K" else search.ROLE_NAMES[edit.state],
            )
            for edit in edits
            if edit.letter != "D"
        ]
        cost = sum(edit.cost for edit in edits)
        return _count_invalid_transitions(initials), cost, search.script(edits), plan

    turns_sql = """transform(plan, it -> struct(
        coalesce(it.role, rows[it.row].role) AS role, coalesce(rows[it.row].text, '') AS text
    ))"""
    fault_counts = {
        name: F.regexp_count("faults", F.lit(code)) for name, code in FAULTS.items()
    }
    planned = with_struct_fields(
        pieces_df,
        _apply_per_distinct_row(
            plan_repair, _REPAIR_SCHEMA, "initials", "faults", "ends"
        ),
    )
    return planned.select(
        *_PIECE_KEYS,
        F.lit(whole).alias("whole"),
        F.expr(turns_sql).alias("turns"),
        "cost",
        "audit",
        *(count.cast("long").alias(name) for name, count in fault_counts.items()),
        "illegal",
        "initials",
        F.expr("array_min(rows.turn) AS first_turn"),
        F.expr("array_max(rows.turn) AS last_turn"),
        F.expr("size(array_compact(array_distinct(rows.turn))) AS n_turns"),
    )


def _with_best_paths(pieces_df: DataFrame, costs: EditCosts) -> DataFrame:
    def find_paths(
        initials: str, faults: str, is_first: bool, is_last: bool
    ) -> list[EditPath]:
        starts = [OPENING] if is_first else search.OPEN_STATES
        goals = [CLOSED] if is_last else search.OPEN_STATES
        return Segment(initials, faults, costs).routes(starts, goals)

    paths = _apply_per_distinct_row(
        find_paths, _PATHS_SCHEMA, "initials", "faults", F.expr("piece = 0"), "closing"
    )
    return pieces_df.select(*_PIECE_KEYS, paths.alias("routes"))


def _choose_boundary_states(
    nodes: DataFrame, last_piece: int, fan_in: int
) -> DataFrame:
    """Select from each node's ``routes`` the ``ends`` used by its conversation's optimal repair."""
    if last_piece == 0:
        return nodes.select(*_PIECE_KEYS, F.lit(OPENING + CLOSED).alias("ends"))
    arrow_type = to_arrow_type(DataType.fromDDL(_PATHS_SCHEMA))

    def merge_paths(groups: pa.Array) -> pa.Array:
        child_paths = (
            [[EditPath(**path) for path in child] for child in group]
            for group in groups.to_pylist()
        )
        return pa.array(map(search.join_routes, child_paths), arrow_type)

    children = F.sort_array(
        F.collect_list(F.struct(F.col("piece").alias("child"), "routes"))
    )
    by_parent = nodes.groupBy("conv_id", F.expr(f"piece div {fan_in} AS parent"))
    parents = materialize(
        by_parent.agg(children.alias("children")).select(
            "conv_id",
            F.col("parent").alias("piece"),
            F.col("children.child").alias("children"),
            apply_in_slices(merge_paths, _PATHS_SCHEMA, "children.routes").alias(
                "routes"
            ),
        )
    )
    parent_boundaries = _choose_boundary_states(parents, last_piece // fan_in, fan_in)
    return (
        join_null_safe(parents, parent_boundaries, _PIECE_KEYS, "inner")
        .selectExpr(
            "conv_id",
            "filter(routes.states, it -> left(it, 1) || right(it, 1) = ends)[0] AS states",
            "posexplode(children) AS (at, piece)",
        )
        .selectExpr(*_PIECE_KEYS, "substr(states, at + 1, 2) AS ends")
    )


def _apply_per_distinct_row(
    function: Callable[..., Any], return_type: str, *columns: ColumnOrName
) -> Column:
    """Apply ``function`` row-wise, memoized per slice, as most conversations share a few patterns."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_memoized(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            map(cache(function), *(array.to_pylist() for array in arrays)), arrow_type
        )

    return apply_in_slices(apply_memoized, return_type, *columns)


def _count_invalid_transitions(initials: str) -> int:
    return sum(
        first + second not in VALID_TRANSITIONS for first, second in pairwise(initials)
    )


def _aggregate_pieces(piece_rows: Iterable[dict[str, Any]]) -> dict[str, Any]:
    counts = dict.fromkeys((*FAULTS, "illegal", "cost"), 0)
    digest = hashlib.sha256()
    separator = b""
    audit = []
    gaps, last_turn, last_initial = 0, None, ""
    for piece in piece_rows:
        counts = {name: count + piece[name] for name, count in counts.items()}
        counts["illegal"] += _count_invalid_transitions(
            last_initial + piece["initials"][0]
        )
        last_initial = piece["initials"][-1]
        if piece["n_turns"]:
            gaps += piece["last_turn"] - piece["first_turn"] + 1 - piece["n_turns"]
            gaps += (
                0 if last_turn is None else max(piece["first_turn"] - last_turn - 1, 0)
            )
            last_turn = piece["last_turn"]
        if piece["transcript"]:
            digest.update(separator + piece["transcript"].encode())
            separator = b"\n"
        audit.append(piece["audit"])
    totals = {
        "gaps": gaps,
        "audit": "".join(audit),
        "repaired_sha256": digest.hexdigest(),
    }
    return {"conv_id": piece["conv_id"], **counts, **totals}

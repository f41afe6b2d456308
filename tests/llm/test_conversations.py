"""Tests for conversation repair. All chat turns are synthetic."""

from __future__ import annotations

import random
from itertools import product

import pytest

from capweave.llm.conversations import search
from capweave.llm.conversations.repair import repair_conversations, repair_report
from capweave.llm.conversations.search import EditCosts, Segment, script
from tests.llm.chats import (
    brute_force_edit_script,
    reference_repair,
    expected_report,
    random_chats,
)
from tests.support import assert_rows_equal, get_physical_plan, table

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def run_edit_search(role_codes, faults, costs=EditCosts()):
    edits = Segment(role_codes, faults, costs).repair()
    return sum(edit.cost for edit in edits), script(edits)


def random_roles_and_faults(rng, length):
    return "".join(rng.choices("uuaasx", k=length)), "".join(
        rng.choices("----tbd", k=length)
    )


def test_search_matches_brute_force():
    cases = [
        ("".join(role_codes), "".join(faults))
        for length in range(3)
        for role_codes in product("suax", repeat=length)
        for faults in product("-tb", repeat=length)
    ]
    rng = random.Random(0)
    for case in cases + [random_roles_and_faults(rng, 3) for _ in range(25)]:
        assert run_edit_search(*case) == brute_force_edit_script(*case)


def test_search_is_optimal_and_heuristic_is_admissible_on_long_conversations():
    rng = random.Random(1)
    for length in [*range(40)] * 10 + [1200]:
        role_codes, faults = random_roles_and_faults(rng, length)
        expected = reference_repair(
            [(role_code, "") for role_code in role_codes], faults
        )[:2]
        assert run_edit_search(role_codes, faults) == expected
        assert Segment(role_codes, faults, EditCosts()).estimates[0] <= expected[0]


def test_ties_break_lexicographically_and_costs_are_configurable():
    assert run_edit_search("uua", "---") == (3, "KIKK")
    assert run_edit_search("uua", "---", EditCosts(delete=3)) == (3, "DKK")
    assert run_edit_search("ua", "b-") == (7, "DIK")
    assert run_edit_search("s", "-") == (4, "D")
    assert Segment("ua", "--", EditCosts()).repair(search.USER, search.SYSTEM) is None
    with pytest.raises(ValueError, match="must cost"):
        EditCosts(insert=0)


def test_repairs_malformed_conversation(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 2, "tool", "Hi."),
        (1, 5, "user", "Bye!"),
    ]
    [chunk] = repair_conversations(table(spark, SCHEMA, rows)).collect()
    assert (chunk.cost, chunk.audit, chunk.duplicate, chunk.illegal) == (
        10,
        "KKDRKI",
        1,
        3,
    )
    assert [tuple(turn) for turn in chunk.turns] == [
        ("system", "Be brief."),
        ("user", "Hello?"),
        ("assistant", "Hi."),
        ("user", "Bye!"),
        ("assistant", ""),
    ]


def test_handles_nulls_ties_duplicates_long_texts_and_column_name_collisions(spark):
    rows = random_chats(150, 12, seed=2)
    rows += rows[::9] + [(None, None, None, None), (None, 1, "user", "é" * 300_000)]
    schema = f"{SCHEMA}, weight int, rows int, cost int, piece int"
    turns = table(spark, schema, [(*row, 1, 2, 3, 4) for row in rows]).repartition(3)
    assert_rows_equal(repair_report(repair_conversations(turns)), expected_report(rows))


@pytest.mark.usefixtures("either_size")
def test_chunking_long_conversations_preserves_results(spark):
    rows = random_chats(25, 40, seed=3) + [(None, 7, "user", "Again.")] * 30
    rows += [(3, 4, "user", "long " * 30_000)]
    repaired = repair_conversations(table(spark, SCHEMA, rows), piece_weight=5)
    assert repaired.selectExpr("max(length(initials))").first()[0] == 5
    assert_rows_equal(repair_report(repaired), expected_report(rows))


def test_text_is_shuffled_once_and_not_passed_to_python_udf(spark):
    turns = spark.range(99).selectExpr(
        "id % 9 conv_id", "id turn", "'user' role", "hex(id) text"
    )
    plan = get_physical_plan(repair_report(repair_conversations(turns)))
    assert plan.count("Exchange") == plan.count("ArrowEvalPython") == 1
    assert "rows#" not in plan.split("ArrowEvalPython")[1].splitlines()[0]


def test_empty_input_returns_no_rows(spark):
    assert repair_report(repair_conversations(table(spark, SCHEMA, []))).collect() == []

"""Tests for running totals and ranks, with and without block partitioning."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from capweave.operators import ordering, tuning
from capweave.session import session_settings
from tests.support import assert_rows_equal, get_physical_plan, table

SCHEMA = "g string, at timestamp_ntz, id int, amount double"


@pytest.fixture(scope="module")
def events():
    rng = random.Random(2)
    return [
        (
            rng.choice(["hot", "hot", None, None, "", 'é"\\', f"cold{event_id}"]),
            dt.datetime(2020, 3, 8, 2, 30, 0, rng.randint(0, 3)),
            event_id,
            rng.choice([None, -2.0, 0.5, 7.0]),
        )
        for event_id in range(200)
    ]


@pytest.mark.usefixtures("either_size")
def test_running_and_overall_totals(spark, events):
    def sum_amounts(rows):
        return float(sum(row[3] or 0 for row in rows))

    expected = []
    for row in events:
        group = [other for other in events if other[0] == row[0]]
        expected.append(
            (
                *row,
                sum_amounts(o for o in group if o[1:3] <= row[1:3]),
                sum_amounts(group),
            )
        )
    totals = ordering.with_running_totals(
        table(spark, SCHEMA, events),
        ["g"],
        ["at", "id"],
        {"so_far": "amount"},
        {"all": "amount"},
    )
    assert_rows_equal(totals, expected)


@pytest.mark.usefixtures("either_size")
def test_ties_share_a_rank(spark, events):
    expected = [
        (*row, 1 + sum(o[0] == row[0] and o[1] < row[1] for o in events))
        for row in events
    ]
    assert_rows_equal(
        ordering.with_ranks(table(spark, SCHEMA, events), ["g"], ["at"]), expected
    )


def test_skewed_group_is_balanced_across_partitions(spark):
    df = spark.range(90_000).selectExpr("id", "IF(id % 3 = 0, -1, id % 1000) AS g")
    with session_settings(spark, {tuning.MIN_BLOCK_ROWS.key: "2000"}):
        numbered = ordering.with_row_numbers(df, ["g"], ["id"])
    partition_stats = numbered.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"),
        F.expr("count_if(g = -1 AND place <> id / 3 + 1) AS wrong"),
    )
    max_partition_rows, mismatch_count = partition_stats.selectExpr(
        "max(rows)", "sum(wrong)"
    ).first()
    assert mismatch_count == 0
    assert max_partition_rows < 6_000


def test_small_groups_use_window_with_single_shuffle(spark):
    df = spark.range(90_000).selectExpr("id", "id % 1000 AS g")
    plan = get_physical_plan(ordering.with_row_numbers(df, ["g"], ["id"]))
    assert plan.count("Exchange") == 1


@pytest.mark.usefixtures("as_if_huge")
def test_duplicate_rows_are_aggregated_before_shuffle(spark):
    df = table(spark, "x int", [(1,)] * 50 + [(2,)] * 30)
    totals = ordering.with_running_totals(df, [], ["x"], {"so_far": "n"}, copies="n")
    assert_rows_equal(totals, [(1, 50, 50), (2, 30, 80)])


def test_nulls_sort_last(spark):
    df = table(spark, "x int", [(None,), (2,), (1,)])
    assert [row.x for row in ordering.sort_rows(df, ["x"]).collect()] == [1, 2, None]
    assert_rows_equal(ordering.first_rows(df, ["x"], 2), [(1, 1), (2, 2)])
    assert_rows_equal(ordering.last_rows(df, ["x"], 5), [(None, 1), (2, 2), (1, 3)])

"""Tests for spell (date interval) operators, using a day-by-day reference calculation."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from capweave.operators import intervals
from tests.support import assert_rows_equal, day, table

SCHEMA = "id int, priority int, opens date, closes date"


def date_range(start, end):
    if start is None or end is None:
        return []
    return [start + dt.timedelta(days=n) for n in range((end - start).days + 1)]


@pytest.fixture(scope="module")
def spells():
    rng = random.Random(1)
    base_date = day("1999-12-10")
    rows = [(0, -1, None, base_date), (0, -2, base_date, None)]
    for priority in range(300):
        start = base_date + dt.timedelta(days=rng.randint(0, 40))
        duration = dt.timedelta(days=rng.choice([-2, 0, 0, 1, 3, 6, 25]))
        rows.append((rng.randint(0, 40), priority, start, start + duration))
    return rows


def test_resolve_overlaps_assigns_each_day_to_one_spell_by_priority(spark, spells):
    expected = {}
    for key, priority, start, end in sorted(spells, reverse=True):
        expected |= {(key, date): priority for date in date_range(start, end)}
    segments = intervals.resolve_overlaps(
        table(spark, SCHEMA, spells), ["id"], "opens", "closes", ["priority"]
    ).collect()
    actual = [
        ((s.id, d), s.priority) for s in segments for d in date_range(s.opens, s.closes)
    ]
    assert sorted(actual) == sorted(expected.items())


@pytest.mark.parametrize(
    "last_day", ["2 * 20000 - 2 - id", "id + 400"], ids=["nested", "chained"]
)
def test_resolve_overlaps_handles_many_spells_for_one_key(spark, last_day):
    spells = spark.range(20_000).selectExpr(
        "1 AS key",
        "int(id) AS number",
        "date_from_unix_date(int(id)) AS opens",
        f"date_from_unix_date(int({last_day})) AS closes",
    )
    segments = intervals.resolve_overlaps(
        spells, ["key"], "opens", "closes", [F.desc("opens")]
    )
    expected = [(number, number, number) for number in range(19_999)]
    if last_day == "id + 400":
        expected.append((19_999, 19_999, 20_399))
    else:
        expected += [
            (number, 39_998 - number, 39_998 - number) for number in range(20_000)
        ]
    assert_rows_equal(
        segments.selectExpr("number", "unix_date(opens)", "unix_date(closes)"), expected
    )


def test_merge_spells_preserves_coverage_and_merges_adjacent_spells(spark, spells):
    covered = {
        (key, date) for key, _, start, end in spells for date in date_range(start, end)
    }
    duplicated = table(spark, SCHEMA, spells * 2)
    merged = intervals.merge_spells(duplicated, ["id"], "opens", "closes").collect()
    assert sorted(
        (m.id, d) for m in merged for d in date_range(m.opens, m.closes)
    ) == sorted(covered)
    assert not [m for m in merged if (m.id, m.closes + dt.timedelta(days=1)) in covered]


def test_counts_overlapping_spells_per_day(spark, spells):
    expected = Counter(
        (key, date) for key, _, start, end in spells for date in date_range(start, end)
    )
    segments = intervals.count_overlapping_spells(
        table(spark, SCHEMA, spells), ["id"], "opens", "closes"
    )
    actual = [
        ((key, d), n)
        for key, *bounds, n in segments.collect()
        for d in date_range(*bounds)
    ]
    assert sorted(actual) == sorted(expected.items())


def test_splits_spells_at_year_boundaries(spark):
    spell = table(spark, "opens date, closes date", [("1999-12-31", "2001-01-01")])
    assert_rows_equal(
        intervals.split_by_year(spell, "opens", "closes"),
        [
            (day("1999-12-31"), day("1999-12-31"), 1999),
            (day("2000-01-01"), day("2000-12-31"), 2000),
            (day("2001-01-01"), day("2001-01-01"), 2001),
        ],
    )


def test_join_spells_uses_inclusive_bounds_and_returns_all_matches(spark):
    df = table(spark, "id int, date date", [(1, f"2020-01-0{n}") for n in (1, 2, 3, 5)])
    spells = [(1, 7, "2020-01-02", "2020-01-03"), (1, 8, "2020-01-03", "2020-01-04")]
    joined = intervals.join_spells(
        df, table(spark, SCHEMA, spells), ["id"], "opens", "closes"
    )
    assert_rows_equal(
        joined.selectExpr("day(date)", "priority"),
        [(1, None), (2, 7), (3, 7), (3, 8), (5, None)],
    )

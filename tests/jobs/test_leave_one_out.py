"""Tests for leave-one-out volume sums by issuer and market, including their shuffle cost."""

from __future__ import annotations

import math

import pytest

from capweave.operators.groups import with_leave_one_out_sum
from capweave.plans.securities.jobs import leave_one_out_sums
from tests.support import assert_rows_equal, day, rows_moved, table, write_sources

MAY, JUNE = "2020-05-29", "2020-06-30"


def prices(tmp_path, rows) -> str:
    columns = ("permno", "date", "permco", "vol")
    return write_sources(tmp_path, msf=[dict(zip(columns, row)) for row in rows])


def test_single_security_issuers_are_not_shuffled(spark, tmp_path):
    dates = [f"2020-{month:02}-28" for month in range(1, 13)]
    rows = [
        (permno, date, max(permno, 2), 1.0) for permno in range(1_000) for date in dates
    ]
    with rows_moved(spark) as metrics:
        sums = leave_one_out_sums(spark, prices(tmp_path, rows)).collect()
    assert 36 < metrics["shuffled"] < 3_000
    assert_rows_equal(
        sums,
        [
            (n, day(date), *rest, 2.0 if n < 3 else 0.0, 999.0)
            for n, date, *rest in rows
        ],
    )


@pytest.mark.usefixtures("either_size")
def test_handles_duplicates_and_nulls(spark, tmp_path):
    cases = [
        (1, MAY, 10, 1.0, 3.0, 31.0),
        (1, MAY, 10, 1.0, 3.0, 31.0),
        (2, MAY, 10, 2.0, 2.0, 30.0),
        (3, MAY, 10, None, None, None),
        (4, MAY, 20, 4.0, 0.0, 28.0),
        (5, MAY, None, 8.0, None, 24.0),
        (None, MAY, 30, 16.0, 0.0, 16.0),
        (6, JUNE, 40, 5.0, 5.0, 5.0),
        (6, JUNE, 40, 5.0, 5.0, 5.0),
        (7, JUNE, 50, None, None, None),
        (4, None, 20, 7.0, None, None),
    ]
    sums = leave_one_out_sums(spark, prices(tmp_path, cases))
    assert_rows_equal(sums.withColumn("date", sums.date.cast("string")), cases)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert leave_one_out_sums(spark, prices(tmp_path, [])).collect() == []


@pytest.mark.parametrize("kind", ["double", "int"])
def test_singleton_group_optimization_preserves_values_and_types(spark, kind):
    special_floats = [math.nan, math.inf, -math.inf, -0.0] if kind == "double" else []
    amounts = [*special_floats, -3, 0, 4, None]
    cases = [(n, MAY, amount) for n, amount in enumerate(amounts)]
    cases += [
        (20, "2020-05-01", 1),
        (20, MAY, 2),
        (21, MAY, 1),
        (21, MAY, 2),
        (21, JUNE, 5),
    ]
    df = table(spark, f"id int, date date, x {kind}", cases)
    baseline, optimized = (
        with_leave_one_out_sum(df, ["id", "date"], "x", "rest", mostly_singletons)
        for mostly_singletons in (False, True)
    )
    assert optimized.dtypes == baseline.dtypes
    assert sorted(map(repr, optimized.collect())) == sorted(
        map(repr, baseline.collect())
    )

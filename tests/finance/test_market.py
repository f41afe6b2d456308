"""Tests for the market indices, using a small panel with hand-computed results."""

from __future__ import annotations

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from capweave.indices import market
from capweave.sources.schemas import BENCHMARK, MissingColumnsError
from tests.support import assert_rows_equal, day, table

JANUARY = day("2020-01-01")
FEBRUARY = day("2020-02-01")
MARCH = day("2020-03-01")
ROWS = [
    (1, JANUARY, 1.0, 0.0, 100),
    (1, FEBRUARY, 0.5, -0.5, 100),
    (1, MARCH, 1.0, 1.0, 100),
    (2, JANUARY, 2.0, 0.0, 200),
    (2, FEBRUARY, 2.2, 0.1, 200),
    (2, MARCH, 2.42, 0.1, 200),
]


def make_panel(spark, rows):
    panel = table(
        spark, "permno int, date date, altprc double, ret double, shrout double", rows
    )
    return panel.withColumn("retx", F.col("ret"))


@pytest.fixture
def benchmark(spark):
    rows = [{"caldt": date, "vwretd": 0.2} for date in (JANUARY, FEBRUARY, MARCH)]
    return table(spark, BENCHMARK, rows)


def test_equal_weighted_index(spark):
    assert_rows_equal(
        market.equal_weighted_index(make_panel(spark, ROWS)),
        [(JANUARY, 0.0, 0.0, 2), (FEBRUARY, -0.2, -0.2, 2), (MARCH, 0.55, 0.55, 2)],
    )


def test_value_weighted_index(spark):
    assert_rows_equal(
        market.value_weighted_index(make_panel(spark, ROWS), freq="MS"),
        [(FEBRUARY, -0.02, -0.02, 490.0), (MARCH, 94 / 490, 94 / 490, 584.0)],
    )


def test_equal_caps_give_equal_weighted_return(spark):
    index = market.value_weighted_index(make_panel(spark, ROWS), cap=F.lit(1.0))
    assert_rows_equal(index.select("date", "vwretd"), [(FEBRUARY, -0.2), (MARCH, 0.55)])


def test_excludes_securities_with_null_group_key(spark):
    panel = make_panel(spark, ROWS).withColumn(
        "exchange", F.expr("IF(permno = 2, 'X', NULL)")
    )
    index = market.value_weighted_index(panel, by=["exchange"])
    assert_rows_equal(index.select("exchange", "vwretd"), [("X", 0.1), ("X", 0.1)])


def test_security_has_no_weight_after_missing_month(spark):
    index = market.value_weighted_index(make_panel(spark, [ROWS[0], *ROWS[2:]]))
    assert_rows_equal(index.select("date", "vwretd"), [(FEBRUARY, 0.1), (MARCH, 0.1)])


@pytest.mark.parametrize(("missing", "expected"), [("skip", 0.1), ("zero", 0.08)])
def test_null_return_is_skipped_or_treated_as_zero(spark, missing, expected):
    panel = make_panel(spark, [ROWS[0], (1, FEBRUARY, 0.5, None, 100), *ROWS[3:5]])
    assert_rows_equal(
        market.value_weighted_index(panel, missing=missing).select("vwretd"),
        [(expected,)],
    )


def test_comparison_drops_first_month(spark, benchmark):
    comparison = market.compare_with_benchmark(make_panel(spark, ROWS), benchmark)
    assert_rows_equal(
        comparison.select("date", "vwretd", "vwretd_manual", "totcnt_manual"),
        [(FEBRUARY, 0.2, -0.02, 2), (MARCH, 0.2, 94 / 490, 2)],
    )


def test_comparison_raises_on_duplicate_key(spark, benchmark):
    with pytest.raises(
        SparkRuntimeException, match="repeated permno and date: 1, 2020-02-01"
    ):
        market.compare_with_benchmark(
            make_panel(spark, [*ROWS, ROWS[1]]), benchmark
        ).collect()


def test_comparison_raises_on_missing_columns(spark, benchmark):
    panel = make_panel(spark, ROWS)
    with pytest.raises(MissingColumnsError, match="the panel .*altprc"):
        market.compare_with_benchmark(panel.drop("altprc"), benchmark)
    with pytest.raises(MissingColumnsError, match="the benchmark .*totcnt"):
        market.compare_with_benchmark(panel, benchmark.drop("totcnt"))

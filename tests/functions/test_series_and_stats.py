"""Tests for time series window expressions and aggregate statistics."""

from __future__ import annotations

import pytest

from capweave.functions import series, stats
from tests.support import assert_rows_equal, table


def evaluate_over_series(spark, values, build_expr):
    df = table(spark, "date int, x double", list(enumerate(values)))
    result = df.select("date", build_expr(series.series_window())).orderBy("date")
    return [row[1] for row in result.collect()]


def test_growth_skips_nulls_and_stays_zero_after_total_loss(spark):
    growth = evaluate_over_series(
        spark, [None, 0.1, None, -1.0, 0.2], lambda w: series.growth("x", w)
    )
    assert growth == [None, 1.1, None, 0.0, 0.0]


def test_pct_change_forward_fills_nulls(spark):
    changes = evaluate_over_series(
        spark, [None, 2.0, None, 3.0, 0.0, 1.0], lambda w: series.pct_change("x", w)
    )
    assert changes == [None, None, 0.0, 0.5, -1.0, None]


def test_rolling_mean_is_null_below_min_count(spark):
    values = [1.0, 2.0, 6.0, None, None]
    full = evaluate_over_series(spark, values, lambda w: series.rolling_mean("x", w, 3))
    relaxed = evaluate_over_series(
        spark, values, lambda w: series.rolling_mean("x", w, 3, min_count=2)
    )
    assert full == [None, None, 3, None, None]
    assert relaxed == [None, 1.5, 3, 4, None]


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(("rows", "min_count"), [(0, None), (3, 4), (3, -1)])
def test_rolling_mean_rejects_invalid_window(rows, min_count):
    with pytest.raises(ValueError):
        series.rolling_mean("x", series.series_window(), rows, min_count)


def test_strict_weighted_mean_is_null_if_any_value_is_null(spark):
    complete = [(2, 100), (3, 200), (2, 100)]
    groups = {
        "whole": complete,
        "holed": [*complete, (None, 50)],
        "void": [(2, 5), (3, -5)],
    }
    rows = [(name, *pair) for name, pairs in groups.items() for pair in pairs]
    means = (
        table(spark, "g string, x double, w double", rows)
        .groupBy("g")
        .agg(stats.weighted_mean("x", "w"), stats.strict_weighted_mean("x", "w"))
    )
    assert_rows_equal(
        means, [("whole", 2.5, 2.5), ("holed", 2.5, None), ("void", None, None)]
    )


def test_correlation_uses_complete_pairs_and_is_null_for_constant_column(spark):
    rows = [
        ("line", 1, 2),
        ("line", 2, 4),
        ("line", 3, 6),
        ("line", None, -90),
        ("one", 1, 1),
    ]
    rows += [("flat", 0.1, b) for b in range(50)] + [("flat", 7, None)]
    pairs = table(spark, "g string, a double, b double", rows).repartition(7)
    result = pairs.groupBy("g").agg(
        stats.pair_count("a", "b"), stats.correlation("a", "b")
    )
    assert_rows_equal(result, [("line", 3, 1.0), ("one", 1, None), ("flat", 50, None)])

"""Tests for the tracking reports, using short series with hand-computed results."""

from __future__ import annotations

from statistics import correlation

from capweave.indices import tracking
from tests.support import assert_rows_equal, day, table

DATES = ["2000-01-31", "2000-02-29", "2000-03-31", "2000-04-28"]
APPROXIMATIONS_SCHEMA = (
    "date date, n_constituents bigint, spindx double, sprtrn double,"
    " ret_approx_a double, ret_approx_b double"
)


def test_exact_replica_has_zero_drift_regardless_of_first_benchmark_return(spark):
    rows = [
        (DATES[0], 3, 110.0, 0.1, None, None),
        (DATES[1], 3, 121.0, 0.1, 0.1, 0.21),
        (DATES[2], 3, 133.1, 0.1, 0.1, 0.05),
    ]
    report = tracking.level_tracking(table(spark, APPROXIMATIONS_SCHEMA, rows))
    assert_rows_equal(
        report.select(
            "series", "final_growth", "peak_growth", "final_drift", "max_abs_drift"
        ),
        [
            ("official", 1.21, 1.21, 0.0, 0.0),
            ("a", 1.21, 1.21, 0.0, 0.0),
            ("b", 1.2705, 1.2705, 0.05, 0.1),
        ],
    )
    replica = report.filter("series = 'a'").select(
        "peak_growth_per_year", "level_correlation"
    )
    assert_rows_equal(replica, [(1.21 * 365.25 / 60, 1.0)])


def test_month_without_benchmark_return_adds_no_drift(spark):
    rows = [(DATES[0], 3, 1.0, 0.0, None, None), (DATES[1], 3, None, None, 0.5, 0.5)]
    report = tracking.level_tracking(table(spark, APPROXIMATIONS_SCHEMA, rows))
    assert_rows_equal(report.select("final_drift").distinct(), [(0.0,)])


def test_methods_are_scored_by_correlation_and_mean_difference(spark):
    rows = [
        (DATES[0], 5, 1.0, 0.02, None, None),
        (DATES[1], 7, 1.0, 0.01, 0.011, 0.03),
        (DATES[2], 6, 1.0, 0.02, 0.021, 0.02),
        (DATES[3], 6, 1.0, 0.03, 0.031, 0.01),
    ]
    coverage = (4, day(DATES[0]), day(DATES[3]), 5, 7)
    assert_rows_equal(
        tracking.method_tracking(table(spark, APPROXIMATIONS_SCHEMA, rows)),
        [
            ("a", *coverage, 0.021, 0.02, 0.001, 1.0, True, True),
            ("b", *coverage, 0.02, 0.02, 0.0, -1.0, False, True),
        ],
    )


def test_market_tracking_uses_per_series_thresholds(spark):
    benchmark = [0.1, -0.1, 0.2, 0.1]
    replicated = {
        "vwretd": benchmark,
        "vwretx": [value + 0.025 for value in benchmark],
        "ewretd": [0.1, 0.1, None, 0.0],
        "ewretx": [value + 0.025 for value in benchmark],
    }
    columns = {
        "date date": DATES,
        "totcnt int": [10, 10, 12, 10],
        "totcnt_manual int": [10] * 4,
    }
    for name, values in replicated.items():
        columns |= {f"{name} double": benchmark, f"{name}_manual double": values}
    comparison = table(spark, ", ".join(columns), list(zip(*columns.values())))

    shifted_drift = (1.125 * 0.925 * 1.225 * 1.125 - 1.1 * 0.9 * 1.2 * 1.1) / 2
    non_null_corr = correlation([0.1, -0.1, 0.1], [0.1, 0.1, 0.0])
    assert_rows_equal(
        tracking.market_tracking(comparison, years=2.0),
        [
            ("vwretd", 4, 0.0, 0.0, 1.0, 0.0, 1.0, 0.2, 5, True),
            ("vwretx", 4, 0.025, 0.025, 1.0, shifted_drift, 1.0, 0.2, 4, False),
            (
                "ewretd",
                4,
                0.1,
                0.2,
                0.25,
                (1.21 - 0.99) / 2,
                non_null_corr,
                0.2,
                2,
                False,
            ),
            ("ewretx", 4, 0.025, 0.025, 1.0, shifted_drift, 1.0, 0.2, 5, True),
        ],
    )

"""Tests for lags, resampling and calendar grids."""

from __future__ import annotations

import pytest
from pyspark.errors import SparkRuntimeException

from capweave.operators import timeseries
from capweave.operators.checks import assert_unique_dates
from tests.support import assert_rows_equal, day, parse_timestamp, table

# Fields: id, month, value, expected row lag, expected calendar lag.
MONTHLY_ROWS = [
    ("A", "1990-01-01", 1, None, None),
    ("A", "1990-02-01", 2, 1, 1),
    ("A", "1990-03-01", 3, 2, 2),
    ("B", "1989-12-01", 12, None, None),
    ("B", "1990-01-01", 1, 12, 12),
    ("B", "1990-02-01", 2, 1, 1),
    ("B", "1990-03-01", 3, 2, 2),
    ("B", "1990-04-01", 4, 3, 3),
    ("B", "1990-06-01", 6, 4, None),
]
TRADING_DAY_ROWS = [
    ("A", "2020-01-15", 1),
    ("A", "2020-01-30", 2),
    ("A", "2020-01-31", None),
    ("A", "2020-02-28", 3),
    ("A", "2020-03-31", 4),
]


@pytest.fixture(params=["date", "timestamp_ntz"])
def series_of(spark, request):
    return lambda rows: table(
        spark, f"id string, date {request.param}, value int", rows
    )


def cast_date_to_string(df):
    return df.withColumn("date", df["date"].cast("date").cast("string"))


def test_row_lag_ignores_gaps(series_of):
    lagged = timeseries.with_row_lags(
        series_of(MONTHLY_ROWS), ["value"], ["id"], ["date"]
    )
    assert lagged.columns[-1] == "L1_value"
    assert_rows_equal(cast_date_to_string(lagged), [row[:4] for row in MONTHLY_ROWS])


def test_null_ids_are_not_grouped_into_a_series(series_of):
    df = series_of([(None, "2020-01-31", 1), (None, "2020-02-29", 2)])
    lagged = timeseries.with_row_lags(df, ["value"], ["id"], ["date"])
    assert_rows_equal(lagged.select("L1_value"), [(None,), (None,)])
    assert timeseries.resample_last(df, ["value"], ["id"], "ME").isEmpty()


def test_calendar_lag_respects_gaps_and_adds_rows(series_of):
    lagged = timeseries.with_calendar_lag(
        series_of(MONTHLY_ROWS), "value", ["id"], "MS"
    )
    added = [("A", "1990-04-01", None, 3, True), ("B", "1990-05-01", None, 4, True)]
    assert_rows_equal(
        cast_date_to_string(lagged),
        [(*row[:3], row[4], False) for row in MONTHLY_ROWS] + added,
    )


def test_negative_lag_acts_as_lead_and_stops_at_first_period(series_of):
    df = series_of(
        [("A", "2020-01-31", 1), ("B", "2020-02-28", 2), ("B", "2020-03-31", 3)]
    )
    assert_rows_equal(
        cast_date_to_string(
            timeseries.with_calendar_lag(df, "value", ["id"], "ME", lags=-2)
        ),
        [
            ("A", "2020-01-31", 1, None, False),
            ("B", "2020-01-31", None, 3, True),
            ("B", "2020-02-28", 2, None, False),
            ("B", "2020-03-31", 3, None, False),
        ],
    )


def test_calendar_lag_matches_trading_days_by_period(series_of):
    lagged = timeseries.with_calendar_lag(
        series_of(TRADING_DAY_ROWS), "value", ["id"], "ME"
    )
    assert_rows_equal(
        cast_date_to_string(lagged).drop("id", "added"),
        [
            ("2020-01-15", 1, None),
            ("2020-01-30", 2, None),
            ("2020-02-28", 3, 2),
            ("2020-03-31", 4, 3),
        ],
    )


def test_label_alignment_keeps_only_grid_dates(series_of):
    df = series_of(TRADING_DAY_ROWS)
    lagged = timeseries.with_calendar_lag(df, "value", ["id"], "ME", align="label")
    expected = [("A", "2020-02-29", None, 2, True), ("A", "2020-03-31", 4, 3, False)]
    assert_rows_equal(cast_date_to_string(lagged), expected)


def test_calendar_lag_supports_hourly_frequency(spark):
    rows = [(1, "2020-01-01 23:10", 1), (1, "2020-01-02 01:05", 2)]
    df = table(spark, "id int, date timestamp_ntz, value int", rows)
    added = timeseries.with_calendar_lag(df, "value", ["id"], "h").filter("added")
    assert_rows_equal(added, [(1, parse_timestamp("2020-01-02 00:00"), None, 1, True)])


def test_resample_uses_last_non_null_value(series_of):
    monthly = timeseries.resample_last(
        series_of(TRADING_DAY_ROWS), ["value"], ["id"], "ME"
    )
    expected = [("2020-01-31", 2), ("2020-02-29", 3), ("2020-03-31", 4)]
    assert_rows_equal(cast_date_to_string(monthly).drop("id"), expected)


def test_calendar_grid_includes_periods_with_no_observations(series_of):
    df = series_of([("A", "2018-05-05", 1), ("B", "2020-05-05", None)])
    grid = timeseries.fill_calendar_grid(df, ["value"], ["id"], "YE")
    observed = {("A", 2018): (True, 1), ("B", 2020): (True, None)}
    grid_keys = [(key, year) for key in "AB" for year in (2018, 2019, 2020)]
    assert_rows_equal(
        grid.selectExpr("id", "year(date)", "observed", "value"),
        [(*grid_key, *observed.get(grid_key, (False, None))) for grid_key in grid_keys],
    )


def test_quarter_boundaries_within_date_range(series_of):
    df = series_of([("A", "2020-03-31", 1), ("A", "2020-10-01", 1)])
    assert_rows_equal(
        timeseries.quarter_boundaries(df, extend=False).drop("within_span"),
        [(day("2020-03-31"), 1), (day("2020-06-30"), 0), (day("2020-09-30"), 0)],
    )


def test_duplicate_date_raises_even_on_count(series_of):
    df = assert_unique_dates(
        series_of([*TRADING_DAY_ROWS, TRADING_DAY_ROWS[0]]), ["id"]
    )
    with pytest.raises(
        SparkRuntimeException, match="repeated id and date: A, 2020-01-15"
    ):
        df.count()

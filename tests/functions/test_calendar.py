"""Tests for date parsing, calendar boundaries and period ordinals."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from capweave.functions import dates
from capweave.functions.periods import period_label, period_ordinal
from capweave.session import session_settings
from tests.support import assert_rows_equal, day, parse_timestamp, table

END_LABELLED_FREQUENCIES = ["D", "W", "ME", "QE", "YE", "BME", "BQE", "BYE"]
START_LABELLED_FREQUENCIES = ["B", "MS", "QS", "YS", "BMS", "BQS", "BYS"]


def test_parse_date_accepts_only_well_formed_valid_dates(spark):
    cases = {
        "1990-01-31": day("1990-01-31"),
        "  1990/1/1 ": day("1990-01-01"),
        "2000-2-29": day("2000-02-29"),
        **dict.fromkeys(
            ["1900-02-29", "1990-13-01", "0000-01-01", "1990-01/31", "19900131"]
        ),
        **dict.fromkeys(
            ["1990-01", "90-01-31", "1990-01-31 00:00", "1990-01-31\n", "", None]
        ),
        **dict.fromkeys(["\t1990-01-31", "１９９０-01-31", "1990-001-01"]),
    }
    df = table(spark, "text string", [(text,) for text in cases])
    assert_rows_equal(df.select("text", dates.parse_date("text")), cases.items())


def test_calendar_functions_ignore_time_of_day(spark):
    df = table(spark, "t timestamp_ntz", [("2019-10-21",), ("2023-03-31 12:00",)])
    funcs = (
        dates.month_end,
        dates.quarter_end,
        dates.previous_quarter_end,
        dates.next_quarter_start,
    )
    assert_rows_equal(
        df.select(
            *(dates.format_date(func("t")) for func in funcs),
            dates.is_rebalance_month("t"),
        ),
        [
            ("2019-10-31", "2019-12-31", "2019-09-30", "2020-01-01", False),
            ("2023-03-31", "2023-03-31", "2022-12-31", "2023-04-01", True),
        ],
    )


def test_subtract_month_clamps_to_month_end():
    assert dates.subtract_month("1965-01-29") == day("1964-12-29")
    assert dates.subtract_month("2020-03-31") == day("2020-02-29")


def test_periods_match_pandas_offsets_before_and_after_epoch(spark):
    days = pd.date_range("1965-12-20", "1973-01-10")
    columns = {}
    for freq in END_LABELLED_FREQUENCIES + START_LABELLED_FREQUENCIES:
        columns[f"n_{freq}"] = period_ordinal("day", freq)
        columns[f"label_{freq}"] = period_label(period_ordinal("day", freq), freq)
    df = table(spark, "day date", [(d.date(),) for d in days])
    periods = df.withColumns(columns).orderBy("day").toArrow().to_pandas()

    for freq in END_LABELLED_FREQUENCIES + START_LABELLED_FREQUENCIES:
        offset = pd.tseries.frequencies.to_offset(freq)
        roll = (
            offset.rollforward if freq in END_LABELLED_FREQUENCIES else offset.rollback
        )
        assert periods[f"label_{freq}"].tolist() == [roll(d).date() for d in days], freq
        assert set(periods[f"n_{freq}"].diff().dropna()) <= {0, 1}, freq


def test_intraday_periods_ignore_session_time_zone(spark):
    times = [
        parse_timestamp("2020-03-08 02:30:45.678901"),
        parse_timestamp("1969-12-31 23:59:59.999999"),
    ]
    freqs = ["h", "min", "s", "ms", "us"]
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        df = table(spark, "t timestamp_ntz", [(t,) for t in times])
        labels = df.select(
            *(period_label(period_ordinal("t", freq), freq) for freq in freqs)
        )
        expected = [
            [pd.Timestamp(t).floor(freq).to_pydatetime() for freq in freqs]
            for t in times
        ]
        assert_rows_equal(labels, expected)


def test_legacy_frequency_aliases_are_equivalent(spark):
    df = table(spark, "t timestamp_ntz", [(dt.datetime(2022, 12, 31, 5, 6, 7),)])
    aliases = {
        "M": "ME",
        "Q": "QE",
        "A": "YE",
        "AS": "YS",
        "BM": "BME",
        "BA": "BYE",
        "T": "min",
    }
    matches = [
        period_ordinal("t", old) == period_ordinal("t", new)
        for old, new in aliases.items()
    ]
    assert all(df.select(*matches).first())


def test_rejects_nanosecond_frequency(spark):
    with pytest.raises(ValueError, match="unknown frequency 'N'"):
        period_ordinal(F.current_date(), "N")

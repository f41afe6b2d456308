"""Tests for the security panel, using hand-computed cases."""

from __future__ import annotations

import pytest

from capweave.plans.extracts.jobs import security_panel
from tests.support import assert_rows_equal, day, write_sources

DATE = "2000-03-31"
FULL_DATE_RANGE = ("1900-01-01", "2099-12-31")
DELISTING_CASES = {
    20: ("2000-03-02", 552, None, None),
    21: ("2000-03-31", 231, None, 0.25),
    22: ("2000-04-01", 552, None, None),
    23: ("1999-03-31", 552, -0.5, -0.5),
    24: ("2000-03-15", 100, None, None),
    25: ("2000-03-15", 575, None, None),
}


@pytest.fixture(scope="module")
def panel(spark, tmp_path_factory):
    def price(security, date=DATE, **columns):
        return {"permno": security, "permco": 1, "date": date, **columns}

    cap_inputs = {"prc": -12.0, "shrout": 5.0, "cfacshr": 4.0}
    source_dir = write_sources(
        tmp_path_factory.mktemp("panel"),
        msf=[
            *(
                price(1, date)
                for date in ("1964-12-28", "1964-12-29", "2022-12-31", "2023-01-01")
            ),
            *(price(2, f"2000-0{month}-28") for month in range(1, 6)),
            *(price(security) for security in (3, 4, 5)),
            price(10, cfacpr=2.0, **cap_inputs),
            price(11, cfacpr=0.0, **cap_inputs),
            *(
                price(security, retx=0.1 if security == 20 else None)
                for security in DELISTING_CASES
            ),
        ],
        msenames=[
            *(
                (security, *FULL_DATE_RANGE, 10)
                for security in (1, 2, 10, 11, *DELISTING_CASES)
            ),
            (2, "2000-02-28", "2000-03-28", 31),
            (2, "2000-03-28", "2000-04-28", 73),
            (3, "1990-01-01", None, 10),
            (4, *FULL_DATE_RANGE, None),
        ],
        msedelist=[
            (security, *delisting) for security, delisting in DELISTING_CASES.items()
        ],
    )
    return security_panel(spark, source_dir)


def test_date_range_starts_one_month_early_and_is_inclusive(panel):
    expected = [(day("1964-12-29"),), (day("2022-12-31"),)]
    assert_rows_equal(panel.filter("permno = 1").select("date"), expected)


def test_latest_name_record_takes_precedence_even_if_ineligible(panel):
    share_codes = panel.filter("permno = 2").selectExpr("month(date)", "shrcd")
    assert_rows_equal(share_codes, [(1, 10), (3, 73), (4, 73), (5, 10)])


def test_drops_rows_without_name_end_date_share_code_or_name_record(panel):
    assert panel.filter("permno IN (3, 4, 5)").isEmpty()


def test_market_cap_uses_absolute_price_and_requires_nonzero_price_factor(panel):
    assert_rows_equal(
        panel.filter("permno IN (10, 11)").select(
            "shrout", "adj_shrout", "adj_prc", "market_cap"
        ),
        [(5_000.0, 20_000.0, 6.0, 120_000.0), (5_000.0, 20_000.0, None, None)],
    )


def test_only_same_month_delistings_fill_missing_returns(panel):
    assert_rows_equal(
        panel.filter("permno >= 20").select(
            "permno", "dlstcd", "dlret", "dlretx", "ret", "retx"
        ),
        [
            (20, 552, -0.3, -0.3, -0.3, 0.1),
            (21, 231, -1.0, 0.25, -1.0, 0.25),
            (22, None, None, None, None, None),
            (23, None, None, None, None, None),
            (24, 100, None, None, None, None),
            (25, 575, -1.0, -1.0, -1.0, -1.0),
        ],
    )

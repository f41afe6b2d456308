"""Tests for the divisor adjustment journal."""

from __future__ import annotations

from collections import Counter
from itertools import groupby

import pytest

from capweave.indices.membership import with_membership_periods
from capweave.plans import inputs
from capweave.plans.divisors.jobs import divisor_index_level, inferred_divisor_journal
from capweave.sources.tables import read_source
from tests.support import assert_rows_equal, write_sources

EVE, DATE = "2020-01-31", "2020-02-28"
BASE_PRICE_ROW = {
    "prc": 10.0,
    "shrout": 1.0,
    "cfacshr": 1.0,
    "cfacpr": 1.0,
    "ret": 0.0,
    "retx": 0.0,
}
# Price row overrides per action, as (previous close, current close). All are value-neutral.
ACTIONS = {
    "split": ({"cfacshr": 2.0, "cfacpr": 2.0}, {"prc": 5.0, "shrout": 2.0}),
    "spin_off": ({"cfacpr": 1.25}, {"prc": 8.0}),
    "special_dividend": ({}, {"prc": 9.0, "retx": -0.1}),
    "share_change": ({}, {"shrout": 1.5}),
    "addition": ({"prc": 30.0}, {"prc": 30.0}),
    "removal": ({}, {}),
    "suspension": ({}, {"prc": None}),
    "resumption": ({"prc": None}, {"ret": None, "retx": None}),
    "nothing": ({}, {}),
}
SPELLS = {"addition": (DATE, DATE), "removal": (EVE, EVE)}


def test_divisor_adjustment_offsets_each_action(spark, tmp_path):
    source_dir = write_sources(
        tmp_path,
        msf=[
            {
                "permno": security,
                "permco": 1,
                "date": date,
                **BASE_PRICE_ROW,
                **overrides,
            }
            for security, action_overrides in enumerate(ACTIONS.values())
            for date, overrides in zip([EVE, DATE], action_overrides)
        ],
        membership=[
            (security, 1, *SPELLS.get(action, (EVE, DATE)))
            for security, action in enumerate(ACTIONS)
        ],
        divisors=[(1, EVE, 700.0), (1, DATE, None)],
    )
    journal = inferred_divisor_journal(spark, source_dir)
    assert_rows_equal(
        journal.select(
            "action", "cap_change", "index_level", "divisor_before", "divisor_after"
        ),
        [
            ("split", 0.0, 100.0, 700.0, 700.0),
            ("spin_off", -2_000.0, 100.0, 700.0, 680.0),
            ("special_dividend", -1_000.0, 100.0, 680.0, 670.0),
            ("share_change", 5_000.0, 100.0, 670.0, 720.0),
            ("addition", 30_000.0, 100.0, 720.0, 1020.0),
            ("removal", -10_000.0, 100.0, 1020.0, 920.0),
            ("suspension", -10_000.0, 100.0, 920.0, 820.0),
            ("resumption", 10_000.0, 100.0, 820.0, 920.0),
        ],
    )
    closing_row = (
        divisor_index_level(spark, source_dir).filter(f"caldt = '{DATE}'").first()
    )
    assert closing_row.float_cap / 920 == 100


def build_journal(spark, base_dir, price_overrides, divisor=200.0, **tables):
    """Build a journal for two members worth 10,000 each, overriding the first's row on ``DATE``."""
    prices = [
        {"permno": security, "permco": 1, "date": date, **BASE_PRICE_ROW}
        for security in (1, 2)
        for date in (EVE, DATE)
    ]
    prices[1] |= price_overrides
    source_dir = write_sources(
        base_dir,
        msf=prices + tables.pop("msf", []),
        membership=[(1, 1, EVE, DATE), (2, 1, EVE, DATE)],
        divisors=[] if divisor == "absent" else [(1, EVE, divisor)],
        **tables,
    )
    if not tables:
        (base_dir / "corporate_actions.parquet").unlink()
    columns = ("action", "cap_change", "divisor_before", "divisor_after")
    return inferred_divisor_journal(spark, source_dir).select(*columns)


@pytest.mark.parametrize("security", [2, 9], ids=["member", "non-member"])
@pytest.mark.parametrize("stray_date", ["2020-02-14", "2020-02-29"])
def test_ignores_rows_not_on_closing_date(spark, tmp_path, security, stray_date):
    off_cycle_row = {
        "permno": security,
        "permco": 1,
        "date": stray_date,
        **BASE_PRICE_ROW,
    }
    journal = build_journal(spark, tmp_path, {"shrout": 1.5}, msf=[off_cycle_row])
    assert_rows_equal(journal, [("share_change", 5_000.0, 200.0, 250.0)])


@pytest.mark.parametrize("divisor", ["absent", None, 0.0])
def test_records_action_when_previous_divisor_is_invalid(spark, tmp_path, divisor):
    journal = build_journal(spark, tmp_path, {"shrout": 1.5}, divisor)
    assert_rows_equal(journal, [("share_change", 5_000.0, None, None)])


def test_announcements_supply_actions_missing_from_adjustment_factors(spark, tmp_path):
    announcements = [
        (1, 1, "2020-02-03", "spinoff", None, 2.0),
        (2, 1, "2020-02-10", " SPLIT", 2.0, 7.0),
        *[(3, 1, DATE, "special_dividend", None, 0.5)] * 2,
        (4, 1, EVE, "special_dividend", None, 3.0),
        (5, 1, "2020-02-11", "dividend", None, 3.0),
        (6, 2, None, "special_dividend", None, 3.0),
        (7, 2, "2020-02-11", "special_dividend", None, -3.0),
    ]
    price_overrides = {"prc": 3.5, "shrout": 2.0}
    assert_rows_equal(
        build_journal(
            spark, tmp_path, price_overrides, corporate_actions=announcements
        ),
        [
            ("special_dividend", -1_000.0, 200.0, 190.0),
            ("spin_off", -2_000.0, 190.0, 170.0),
            ("split", 0.0, 170.0, 170.0),
        ],
    )


@pytest.mark.usefixtures("as_if_huge")
def test_entries_chain_from_published_divisor_and_preserve_index_level(
    spark, awkward_dir
):
    levels = divisor_index_level(spark, awkward_dir).collect()
    published_levels = {(row.indno, row.caldt): row for row in levels}
    prices = read_source(spark, awkward_dir, "msf")
    memberships = inputs.membership(spark, awkward_dir)
    member_counts = Counter(
        row.date
        for row in with_membership_periods(
            prices, memberships, ["indno"], "inner"
        ).collect()
    )
    dates_by_count = sorted(member_counts, key=lambda date: (member_counts[date], date))
    closing_dates = sorted(
        {(date.year, date.month): date for date in dates_by_count}.values()
    )
    entries = inferred_divisor_journal(spark, awkward_dir)
    assert {entry.action for entry in entries.collect()} == set(ACTIONS) - {"nothing"}
    journal = sorted(entries.filter("index_level IS NOT NULL").collect())
    assert journal
    for (indno, date), entries in groupby(
        journal, key=lambda entry: (entry.indno, entry.date)
    ):
        prev_close = published_levels[
            indno, closing_dates[closing_dates.index(date) - 1]
        ]
        cap = prev_close.float_cap
        divisor = prev_close.divisor
        for entry in entries:
            assert entry.divisor_before == pytest.approx(divisor, abs=1e-6)
            cap = cap + entry.cap_change
            divisor = entry.divisor_after
            assert cap / prev_close.index_level == pytest.approx(divisor, abs=1e-6)

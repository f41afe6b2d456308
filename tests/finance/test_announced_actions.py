"""Test divisor adjustments for announced corporate actions against hand-computed values."""

from __future__ import annotations

from capweave.plans.divisors.jobs import corporate_action_divisor
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    write_sources,
)

EVE, NEXT = "2020-01-31", "2020-02-28"


def test_adjusts_divisor_in_proportion_to_market_cap_change(spark, tmp_path):
    prices = {
        1: (10.0, 5.0),
        2: (30.0, 30.0),
        3: (20.0, 99.0),
        4: (None, 8.0),
        5: (65.0, 1.0),
    }
    spells = {
        1: (EVE, NEXT),
        2: (EVE, EVE),
        3: (NEXT, NEXT),
        4: (NEXT, NEXT),
        5: (EVE, NEXT),
    }
    actions = [
        (1, 1, "2020-02-05", "special_dividend", None, 1.0),
        (2, 1, "2020-02-10", " SPLIT ", 2.0, None),
        (3, 1, "2020-02-10", "special_dividend", 9.0, 0.5),
        (4, 1, NEXT, "spinoff", None, 3.0),
        (5, 1, EVE, "spinoff", None, 7.0),
        (6, 2, NEXT, "spinoff", None, 7.0),
        (7, 5, NEXT, "dividend", None, 7.0),
        (8, 5, NEXT, "split", 0.0, 7.0),
        (9, 5, None, "spinoff", None, 7.0),
    ]
    source_dir = write_sources(
        tmp_path,
        msf=[
            {"permno": security, "permco": 1, "date": date, "prc": price, "shrout": 1.0}
            for security in prices
            for date, price in zip((EVE, NEXT), prices[security])
        ],
        membership=[
            *((security, 1, *spells[security]) for security in spells),
            (2, 2, EVE, EVE),
        ],
        float_factors=[(1, 0.5)],
        divisors=[(1, EVE, 100.0), (1, NEXT, None), (2, EVE, 0.0), (2, NEXT, 1.0)],
        corporate_actions=actions * 2,
    )

    adjustments_df = corporate_action_divisor(spark, source_dir)

    assert_rows_equal(
        adjustments_df.drop("caldt"),
        [
            (1, 3, "addition", 20_000.0, 100.0, 120.0),
            (1, 4, "addition", 8_000.0, 120.0, 128.0),
            (1, 2, "removal", -30_000.0, 128.0, 98.0),
            (1, 1, "special_dividend", -1_000.0, 98.0, 97.0),
            (1, 1, "spinoff", -3_000.0, 97.0, 94.0),
            (1, 1, "split", 0.0, 94.0, 94.0),
            (2, 2, "removal", -30_000.0, None, None),
        ],
    )
    assert_matches_sql(
        adjustments_df, "corporate_action_divisor", connect_duckdb(source_dir)
    )

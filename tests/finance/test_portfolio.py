"""Tests for the headline index and its portfolio, using three securities over five months.

Security 1 is always a member. Security 2 leaves the index after February but is held until the
March rebalance. Security 3 joins at that rebalance and has no row in May.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from capweave.indices import approximations, divisor, holdings, membership, portfolio
from tests.support import assert_rows_equal, day, table

DATES = [
    day(d)
    for d in ("2020-01-31", "2020-02-28", "2020-03-31", "2020-04-30", "2020-05-29")
]
PRICES_AND_RETURNS = {
    1: [(10, None), (12, 0.2), (15, 0.25), (18, 0.2), (9, -0.5)],
    2: [(30, None), (-27, -0.1), (13.5, -0.5), (27, 1), (27, 0)],
    3: [(20, None), (25, 0.25), (45, 0.8), (36, -0.2)],
}


def make_panel(spark, histories):
    rows = [
        (s, date, *obs)
        for s, series in histories.items()
        for date, obs in zip(DATES, series)
    ]
    return table(
        spark, "permno int, date date, prc double, retx double", rows
    ).selectExpr(
        "*", "100D AS shrout", "abs(prc) AS adj_prc", "abs(prc) * 100 AS market_cap"
    )


def collect_by_date(df, column):
    return [row[column] for row in df.orderBy("date").collect()]


@pytest.fixture
def panel(spark):
    return make_panel(spark, PRICES_AND_RETURNS)


@pytest.fixture
def spells(spark):
    rows = [
        (1, 7, "2000-01-01", "2030-01-01"),
        (1, 8, "2020-02-01", "2020-02-29"),
        (2, 7, "2000-01-01", "2020-02-28"),
        (3, 7, "2020-03-31", "2030-01-01"),
    ]
    return table(spark, "permno int, indno int, mbrstartdt date, mbrenddt date", rows)


def test_both_methods(spark, panel, spells):
    benchmark = table(
        spark, "caldt date, spindx double, sprtrn double", [(d, 8, 1) for d in DATES]
    )
    assert_rows_equal(
        approximations.compute_both_methods(panel, spells, benchmark).drop(
            "spindx", "sprtrn"
        ),
        [
            (DATES[0], 4000.0, 2, 8.0, None, None, 2.0, None),
            (DATES[1], 3900.0, 2, 7.8, -0.025, 0.975, 4.0, -0.025),
            (DATES[2], 6000.0, 2, 12.0, 7 / 13, 1.5, 8.0, -0.3125),
            (DATES[3], 5400.0, 2, 10.8, -0.1, 1.35, 16.0, -0.1),
            (DATES[4], 900.0, 1, 1.8, -5 / 6, 0.225, 32.0, -0.125),
        ],
    )


def test_starting_in_cash_gives_zero_return_until_first_rebalance(panel, spells):
    index = portfolio.rebalanced_index(panel, spells, initial="cash")
    assert collect_by_date(index, "ret_approx_b") == pytest.approx(
        [None, 0, 0, -0.1, -0.125]
    )


def test_index_market_cap_is_zero_on_dates_without_members(panel, spells):
    totals = membership.member_market_cap(panel, spells, by=["indno"]).filter(
        "indno = 8"
    )
    assert collect_by_date(totals, "index_market_cap") == [0, 1200, 0, 0, 0]


def test_portfolio_raises_on_duplicate_key_even_for_non_members(panel, spells):
    panel_with_duplicate = panel.union(panel.filter("permno = 3").limit(1))
    with pytest.raises(SparkRuntimeException, match="repeated permno and date: 3"):
        portfolio.rebalanced_index(
            panel_with_duplicate, spells.filter("permno < 3")
        ).collect()


def test_holdings_drift_between_rebalances(panel, spells):
    march_nav = 0.25 * 1.5 + 0.75 * 0.45
    expected = [
        1,
        0.975,
        march_nav,
        march_nav * 0.9,
        march_nav * (0.25 * 0.6 + 0.75 * 0.8),
    ]
    values = portfolio.self_financing_portfolio(panel, spells)
    assert collect_by_date(values, "portfolio_value") == pytest.approx(expected)


def test_portfolio_value_is_exactly_zero_after_total_loss(spark, spells):
    histories = {
        1: [(3, None), (3.3, 0.1), (1, -1), (2, 1)],
        2: [(7, None), (9, 0.37), (1, -1)],
    }
    values = portfolio.self_financing_portfolio(make_panel(spark, histories), spells)
    assert [tuple(row)[1:] for row in values.orderBy("date").collect()][2:] == [
        (0, -1),
        (0, None),
    ]


def test_turnover(panel, spells):
    assert_rows_equal(holdings.turnover(panel, spells), [(DATES[2], 2, 1, 1, 0.75)])


def test_attribution_sums_to_portfolio_returns(panel, spells):
    assert_rows_equal(
        holdings.return_attribution(panel, spells),
        [(2020, 1, 4, 0, 0.0375), (2020, 2, 2, 0, -0.45), (2020, 3, 2, 1, -0.15)],
    )


def test_membership_changes_adjust_divisor_and_preserve_index_level(panel, spells):
    flat_prices = panel.withColumns(
        {"adj_prc": F.lit(5.0), "market_cap": F.col("permno") * 100.0}
    )
    levels = divisor.chained_levels(flat_prices, spells).orderBy("date").collect()
    assert [row.index_level for row in levels] == [100] * 5
    assert [row.divisor for row in levels] == [3, 3, 4, 4, 1]


@pytest.mark.usefixtures("either_size")
def test_capped_weights_match_iterative_capping(spark):
    rows, expected = [], []
    for date, size in zip(DATES, [1, 3, 4, 12, 150]):
        weights = (
            np.random.default_rng(size).choice([1.0, 1.0, 2.0, 30.0, 80.0, 900.0], size)
            ** 2
        )
        weights /= weights.sum()
        capped, limit = weights.copy(), 3 / size
        while (capped > limit).any():
            mask = capped >= limit
            capped = np.where(
                mask, limit, capped * (1 - mask.sum() * limit) / capped[~mask].sum()
            )
        rows += [(date, i, weight) for i, weight in enumerate(weights.tolist())]
        expected += capped.tolist()
    result_df = holdings.capped_weights(
        table(spark, "date date, permno int, weight double", rows)
    )
    assert_rows_equal(
        result_df, [(*row, capped) for row, capped in zip(rows, expected)]
    )

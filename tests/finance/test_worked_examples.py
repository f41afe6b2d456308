"""Compare job output on small source tables with hand-computed results."""

from __future__ import annotations

import pytest

from capweave.plans.catalog import get_all_jobs
from tests.support import assert_rows_equal, day, write_sources

FULL_DATE_RANGE = ("1900-01-01", "2099-12-31")
STANDARD_FORMAT = ("INDL", "C", "STD")
PRICE_DEFAULTS = {"permco": 1, "shrout": 1.0, "cfacshr": 1.0, "cfacpr": 1.0}
JAN = "2000-01-31"
FEB = "2000-02-29"
MAR = "2000-03-31"
APR = "2000-04-28"


@pytest.fixture
def run(spark, tmp_path):
    """Return a job runner that gives each ``msf`` security an eligible name record by default."""

    def run_job(job, **tables):
        securities = {row["permno"] for row in tables.get("msf", [])}
        names = [(security, *FULL_DATE_RANGE, 10, 1, 2834) for security in securities]
        return get_all_jobs()[job](
            spark, write_sources(tmp_path, **{"msenames": names, **tables})
        )

    return run_job


def price(security, date, **columns):
    return {"permno": security, "date": date, **PRICE_DEFAULTS, **columns}


@pytest.mark.usefixtures("either_size")
def test_leave_one_out_sums_keep_precision_with_extreme_volume(run):
    prices = [price(n, JAN, vol=vol) for n, vol in enumerate([1e18, 25.0, 30.0, None])]
    assert_rows_equal(
        run("leave_one_out_sums", msf=prices).select(
            "issuer_others_vol", "market_others_vol"
        ),
        [(55.0, 55.0), (1e18, 1e18), (1e18, 1e18), (None, None)],
    )


@pytest.mark.usefixtures("either_size")
def test_extreme_market_cap_does_not_affect_own_peer_return(run):
    caps_and_returns = [(3e12, 0.37), (1_000.0, 0.013), (2_000.0, 0.022)]
    prices = [
        price(n, date, altprc=cap, ret=ret)
        for n, (cap, ret) in enumerate(caps_and_returns)
        for date in (JAN, FEB)
    ]
    peers = run("peer_return_leave_one_out", msf=prices).filter(
        f"permno = 0 AND date = '{FEB}'"
    )
    assert_rows_equal(
        peers.select("industry", "n_peers", "peer_return"), [(28, 2, 0.019)]
    )


def test_long_chain_of_issuers_and_links_forms_one_connected_component(run):
    prices = [price(n, JAN, permco=n // 2) for n in (*range(10, 70), 80, 81, 90)]
    links = [(f"{(n + 1) // 2:06}", n, "LU", "P") for n in range(11, 71)]
    links += [
        ("000006", 80, "NR", "P"),
        ("000006", 90, "LU", "J"),
        ("000006", None, "LU", "P"),
    ]
    assert_rows_equal(
        run("linked_security_groups", msf=prices, company_links=links),
        [*((n, 10, 61) for n in range(10, 71)), (80, 80, 2), (81, 80, 2), (90, 90, 1)],
    )


def test_weights_are_held_between_rebalances(run):
    closes = {1: [10, 30, 30, 90], 2: [-30, 30, 30, 30], 3: [60, 60, 90, 10]}
    dates = (JAN, FEB, MAR, APR)
    tables = {
        "msf": [
            price(n, date, prc=prc)
            for n in closes
            for date, prc in zip(dates, closes[n])
        ],
        "membership": [
            (1, 7, JAN, APR),
            (1, 8, JAN, FEB),
            (2, 7, JAN, JAN),
            (3, 7, FEB, APR),
        ],
    }
    assert_rows_equal(
        run("member_weights", **tables).selectExpr("month(date)", "permno", "weight"),
        [(1, 1, 0.25), (1, 2, 0.75), (2, 1, 1 / 3), (2, 3, 2 / 3)]
        + [(3, 1, 0.25), (3, 3, 0.75), (4, 1, 0.9), (4, 3, 0.1)],
    )
    held_weights = run("held_portfolio_weights", **tables)
    assert_rows_equal(
        held_weights.selectExpr(
            "month(date)", "permno", "month(rebalanced_on)", "weight"
        ),
        [(1, 1, 1, 0.25), (1, 2, 1, 0.75), (2, 1, 1, 0.25), (2, 2, 1, 0.75)]
        + [(3, 1, 3, 0.25), (3, 3, 3, 0.75), (4, 1, 3, 0.25), (4, 3, 3, 0.75)],
    )


def test_share_issuance_affects_method_a_but_not_method_b(run):
    prices = [price(1, JAN, prc=10.0), price(1, FEB, prc=11.0, retx=0.1, shrout=2.0)]
    benchmark = [
        {"caldt": JAN, "spindx": 50.0},
        {"caldt": FEB, "spindx": 54.0, "sprtrn": 0.08},
    ]
    assert_rows_equal(
        run(
            "method_comparison_series",
            msf=prices,
            msix=benchmark,
            membership=[(1, 7, JAN, FEB)],
        ),
        [
            (day(JAN), 50.0, None, None, None, 50.0, 50.0),
            (day(FEB), 54.0, 0.02, 1.1, 1.1, 110.0, 55.0),
        ],
    )


def test_size_value_portfolio_returns_and_factor_premiums(run):
    book_to_market = [1, 4, 5, 8, 9, 2, 3, 6, 7, 10]
    dates = ("1999-12-31", "2000-06-30", "2000-07-31", "2001-07-31")
    securities = range(1, 11)
    tables = {
        "msf": [
            price(n, date, prc=1000.0 * n, altprc=-1.0, ret=n / 100)
            for n in (*securities, 11)
            for date in dates
        ],
        "company_links": [
            (str(n), n, "LC", "P", FULL_DATE_RANGE[0]) for n in securities
        ],
        "funda": [
            (
                str(n),
                "1999-09-30",
                *STANDARD_FORMAT,
                None,
                None,
                None,
                float(n * ratio),
                0.0,
            )
            for n, ratio in zip(securities, book_to_market)
        ],
    }
    small_cap_returns = (0.01, 0.025, 0.045)
    large_cap_returns = (0.065, 0.085, 0.1)
    assert_rows_equal(
        run("size_value_factors", **tables),
        [
            (
                day("2000-07-31"),
                10,
                *small_cap_returns,
                *large_cap_returns,
                -0.17 / 3,
                0.035,
            )
        ],
    )


def test_repo_trades_join_on_full_cusip_and_month(run):
    def make_trade(trade_id, trade_ts, rate, amount, cusip="037833100"):
        columns = {"trade_id": trade_id, "trade_ts": trade_ts, "cusip": cusip}
        return {**columns, "rate": rate, "start_leg_amount": amount}

    trades = [
        *[make_trade(2, "2000-01-03T10:00", 2.0, 300.0)] * 2,
        make_trade(1, "2000-01-03T10:00", 4.0, 100.0),
        make_trade(3, "2000-01-04T10:00", 9.0, None),
        make_trade(4, "2000-01-31T23:59", None, 600.0),
        make_trade(5, "2000-02-01T00:00", 1.0, -50.0),
        make_trade(6, "2000-01-05T10:00", 1.0, 70.0, cusip="03783310"),
    ]
    prices = [price(1, JAN, cusip="03783310", prc=-4.0)]
    assert_rows_equal(
        run("collateral_to_securities", msf=prices, repo_trades=trades),
        [(1, day(JAN), "037833100", 4, 1_000.0, 2.5, 0.25)],
    )
    assert_rows_equal(
        run("running_collateral_volume", repo_trades=trades).select(
            "trade_id", "running_amount"
        ),
        [(1, 100.0), (2, 400.0), (3, None), (4, 1_000.0), (5, 950.0), (6, 70.0)],
    )

"""Tests comparing the approximate aggregation jobs with exact results."""

from __future__ import annotations

import pytest

from capweave.plans.catalog import build_sql_statement
from capweave.plans.lending.jobs import approx_weighted_quantiles
from capweave.plans.quality.jobs import approx_merge_stats, approx_yearly_profile
from tests.support import connect_duckdb


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_merge_stats_within_tolerance(spark, source_dir):
    exact = (
        connect_duckdb(source_dir)
        .sql(build_sql_statement("merge_stats"))
        .order("merge_name")
        .fetchall()
    )
    estimates = sorted(approx_merge_stats(spark, source_dir).collect())
    for estimate, (name, left, right, union, intersection, *_) in zip(
        estimates, exact, strict=True
    ):
        assert estimate.merge_name == name
        assert estimate[1:4] == pytest.approx((left, right, union), rel=0.02, abs=1)
        assert estimate.approx_intersection == pytest.approx(
            intersection, abs=0.02 * union
        )


def test_approx_yearly_profile_within_tolerance(spark, source_dir):
    prices_by_year = (
        connect_duckdb(source_dir)
        .sql("SELECT year(date) AS year, * FROM msf")
        .df()
        .groupby("year")
    )
    profile = sorted(approx_yearly_profile(spark, source_dir).collect())
    for row, (year, prices) in zip(profile, prices_by_year, strict=True):
        returns = prices["ret"].dropna()
        assert row[:3] == (year, len(prices), len(returns))
        assert row.approx_securities == pytest.approx(
            prices["permno"].nunique(), rel=0.02
        )
        assert row.approx_issuers == pytest.approx(prices["permco"].nunique(), rel=0.02)
        for q, estimate in zip([0.25, 0.5, 0.75], row[5:]):
            assert (returns == estimate).any()
            assert (returns < estimate).sum() <= (q + 0.002) * len(returns) + 1
            assert (returns <= estimate).sum() >= (q - 0.002) * len(returns) - 1


def test_approx_weighted_quantiles_within_tolerance(spark, source_dir):
    valid_trades_sql = (
        "SELECT * FROM repo_trades WHERE rate IS NOT NULL AND start_leg_amount > 0"
    )
    trades_by_tenor = (
        connect_duckdb(source_dir).sql(valid_trades_sql).df().groupby("bus_tenor_bin")
    )
    estimates = approx_weighted_quantiles(spark, source_dir).collect()
    assert len(estimates) == 5 * len(trades_by_tenor)
    for tenor, percentile, n_used, estimate in estimates:
        trades = trades_by_tenor.get_group(tenor)
        weights = trades["start_leg_amount"] / trades["start_leg_amount"].sum()
        assert n_used == len(trades)
        assert weights[trades["rate"] < estimate].sum() <= percentile / 100 + 0.0025
        assert weights[trades["rate"] <= estimate].sum() >= percentile / 100 - 0.0025

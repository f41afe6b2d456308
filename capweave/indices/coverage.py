"""Measure how well a large-cap index represents the total market."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capweave.functions import stats
from capweave.functions.dates import DateLike, in_date_range
from capweave.indices.market import value_weighted_measures, with_prior_cap
from capweave.indices.portfolio import rebalanced_index


def market_coverage(
    panel: DataFrame, membership: DataFrame, index_start: DateLike
) -> DataFrame:
    """Compare index and market caps and returns on each panel date from ``index_start``.

    ``cap_share`` is the members' share of the total adjusted cap, or null if the total is 0.
    ``index_return`` is their quarterly rebalanced portfolio return and ``market_return`` is the
    value-weighted market return, both excluding dividends. Rows before ``index_start`` are used
    only for the initial market weights.
    """
    in_window = in_date_range("date", index_start, None)
    market = (
        with_prior_cap(panel)
        .filter(in_window)
        .groupBy("date")
        .agg(
            F.count("*").alias("n_securities"),
            stats.total("market_cap").alias("total_cap"),
            value_weighted_measures()["vwretx"].alias("market_return"),
        )
    )
    return (
        rebalanced_index(panel.filter(in_window), membership)
        .join(market, "date")
        .selectExpr(
            "date",
            "n_securities",
            "n_constituents",
            "try_divide(index_market_cap, total_cap) AS cap_share",
            "market_return",
            "ret_approx_b AS index_return",
            "ret_approx_b - market_return AS excess_return",
        )
    )

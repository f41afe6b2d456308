"""Compute size and value factors from six portfolios sorted on size and book-to-market."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capweave.functions import stats
from capweave.functions.columns import alias_columns
from capweave.indices.market import with_prior_cap
from capweave.operators.intervals import join_spells
from capweave.operators.joins import broadcast_by_date
from capweave.operators.ordering import with_running_totals
from capweave.sources.scratch import materialize

JUNE, DECEMBER = 6, 12
SIZES = ("small", "big")
VALUES = ("low", "mid", "high")


def size_value_groups(linked_panel: DataFrame) -> DataFrame:
    """Assign each security a ``size`` and ``value`` group, valid from July through the next June.

    A security needs a positive cap on the last date of June and a positive ``book_to_market`` on
    the last date of the previous December. The bottom half by cap is small; the bottom 30% by
    book-to-market is low and the top 30% is high. Ties are broken by ``permno``.
    """
    formation_rows = linked_panel.filter(F.month("date").isin(JUNE, DECEMBER))
    metric_sql = f"IF(month(date) = {JUNE}, market_cap, book_to_market) AS figure"
    metrics = materialize(formation_rows.selectExpr("permno", "date", metric_sql))
    closes = (
        metrics.groupBy(F.last_day("date"))
        .agg(F.max("date").alias("date"))
        .select("date")
    )
    closing_rows = metrics.filter("figure > 0").join(
        broadcast_by_date(closes), "date", "left_semi"
    )
    annual_metrics = closing_rows.groupBy(
        "permno", F.year(F.add_months("date", 1)).alias("year")
    ).agg(
        F.expr(f"max(figure) FILTER (WHERE month(date) = {JUNE}) AS size"),
        F.expr(f"max(figure) FILTER (WHERE month(date) = {DECEMBER}) AS value"),
    )
    ranked = with_running_totals(
        materialize(
            annual_metrics.dropna().unpivot(
                ["permno", "year"], None, "measure", "figure"
            )
        ),
        ["year", "measure"],
        ["figure", "permno"],
        running={"rank": F.lit(1)},
        overall={"n": F.lit(1)},
    )
    size_sql = "IF(2 * rank <= n, 'small', 'big')"
    value_sql = "IF(10 * rank <= 3 * n, 'low', IF(10 * rank > 7 * n, 'high', 'mid'))"
    groups = ranked.groupBy("permno", "year").agg(
        F.expr(f"max({size_sql}) FILTER (WHERE measure = 'size') AS size"),
        F.expr(f"max({value_sql}) FILTER (WHERE measure = 'value') AS value"),
    )
    bounds = (
        "make_date(year, 7, 1) AS first_day",
        "make_date(year + 1, 6, 30) AS last_day",
    )
    return groups.selectExpr("permno", *bounds, "size", "value")


def size_value_factors(panel: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute the six portfolio returns and both factors per date, weighting by prior-month cap."""
    weighted = with_prior_cap(panel)
    # Force a sort-merge join. There is one interval per security and year, but Spark estimates their
    # size from the compressed metrics file and would broadcast them even when far too large.
    group_intervals = groups.hint("merge")
    rows = join_spells(
        weighted, group_intervals, ["permno"], "first_day", "last_day", how="inner"
    )

    def portfolio_return(size: str, value: str) -> Column:
        in_portfolio = (F.col("size") == size) & (F.col("value") == value)
        return stats.weighted_mean(F.when(in_portfolio, F.col("ret")), F.abs("weight"))

    returns = {
        f"{size}_{value}": portfolio_return(size, value)
        for size, value in product(SIZES, VALUES)
    }
    monthly = rows.groupBy("date").agg(
        F.count("*").alias("n_securities"), *alias_columns(returns)
    )
    return monthly.selectExpr(
        "*",
        "(small_low + small_mid + small_high - big_low - big_mid - big_high) / 3 AS size_factor",
        "(small_high + big_high - small_low - big_low) / 2 AS value_factor",
    )

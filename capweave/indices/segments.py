"""Market segments and cross-sections: industries, size deciles, peer returns and return bands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capweave.functions import caps, stats
from capweave.indices.market import market_indices, with_prior_cap
from capweave.operators.groups import with_date_aggregates, with_sums_excluding_row
from capweave.operators.intervals import join_spells
from capweave.operators.joins import broadcast_by_date
from capweave.operators.ordering import with_running_totals
from capweave.operators.quantiles import weighted_quantiles
from capweave.operators.weighted import weighted_std
from capweave.sources.scratch import materialize

DECEMBER = 12


def industry() -> Column:
    """Return the first two digits of the four-digit SIC industry code."""
    return F.floor(F.col("siccd") / 100).cast("int")


def industry_indices(panel: DataFrame) -> DataFrame:
    """Compute equal- and value-weighted indices per industry, using point-in-time SIC codes."""
    industry_df = with_prior_cap(panel).withColumn("industry", industry())
    indices_df = market_indices(industry_df, by=["industry"])
    return indices_df.select("industry", "date", "totcnt", "ewretd", "vwretd", "totval")


def size_groups(panel: DataFrame, n_groups: int = 10) -> DataFrame:
    """Assign each security a ``decile`` by its market cap on the last date in December.

    Each assignment is valid for the following calendar year. Group 1 holds the smallest securities.
    """
    december_df = panel.filter(F.month("date") == DECEMBER)
    caps_df = materialize(
        december_df.select("permno", "date", caps.plain_cap().alias("size"))
    )
    year_ends_df = (
        caps_df.groupBy(F.year("date")).agg(F.max("date").alias("date")).select("date")
    )
    ranked_df = with_running_totals(
        caps_df.filter("size > 0"),
        ["date"],
        ["size", "permno"],
        running={"rank": F.lit(1)},
        overall={"n_ranked": F.lit(1)},
    )
    return ranked_df.join(
        broadcast_by_date(year_ends_df), "date", "left_semi"
    ).selectExpr(
        "permno",
        "make_date(year(date) + 1, 1, 1) AS first_day",
        "make_date(year(date) + 1, 12, 31) AS last_day",
        f"int(1 + {n_groups} * (rank - 1) div n_ranked) AS decile",
    )


def size_decile_indices(panel: DataFrame, n_groups: int = 10) -> DataFrame:
    """Compute equal- and value-weighted indices per size group, reconstituted every December."""
    weighted_df = with_prior_cap(panel)
    deciles_df = size_groups(panel, n_groups)
    joined_df = join_spells(
        weighted_df, deciles_df, ["permno"], "first_day", "last_day", how="inner"
    )
    indices_df = market_indices(joined_df, by=["decile"])
    return indices_df.selectExpr(
        "decile", "date", "totcnt AS n_securities", "ewretd", "vwretd"
    )


def return_bands(panel: DataFrame) -> DataFrame:
    """Compute return quartiles and standard deviation per date, weighted by prior-month cap."""
    weighted_df = with_prior_cap(panel).selectExpr(
        "date", "ret", "abs(weight) AS weight"
    )
    valid_df = materialize(weighted_df.filter("ret IS NOT NULL AND weight > 0"))
    quartiles = {"lower": 0.25, "median": 0.5, "upper": 0.75}
    mean_df = with_date_aggregates(
        valid_df, {"mean": stats.weighted_mean("ret", "weight")}
    )
    std_df = mean_df.groupBy("date").agg(
        weighted_std("ret", "weight", "mean").alias("dispersion")
    )
    return weighted_quantiles(valid_df, "ret", "weight", quartiles, by=["date"]).join(
        std_df, "date"
    )


def peer_returns(panel: DataFrame) -> DataFrame:
    """Compute each row's cap-weighted industry return for that date, excluding the row itself."""
    weight_expr = "IF(ret IS NOT NULL AND weight <> 0, abs(weight), NULL) AS weight"
    industry_df = with_prior_cap(panel).withColumn("industry", industry())
    sum_exprs = {
        "peer_weight": F.col("weight"),
        "peer_gain": F.expr("weight * ret"),
        "peers": F.expr("int(weight IS NOT NULL)"),
    }
    peer_sums_df = with_sums_excluding_row(
        materialize(
            industry_df.selectExpr("permno", "date", "industry", "ret", weight_expr)
        ),
        ["date", "industry"],
        sum_exprs,
    )
    return peer_sums_df.selectExpr(
        "permno",
        "date",
        "industry",
        "coalesce(peers, 0) AS n_peers",
        "IF(peers > 0, try_divide(peer_gain, peer_weight), NULL) AS peer_return",
    )

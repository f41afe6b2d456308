"""Compute index levels as market value divided by a published or derived divisor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capweave.functions import caps, stats
from capweave.functions.series import so_far, series_window
from capweave.indices.membership import in_membership_period, with_membership_periods

BASE_LEVEL = 100.0


def with_float_caps(prices: DataFrame, float_factors: DataFrame) -> DataFrame:
    """Add the investable weight factor ``iwf`` and ``float_cap`` to each price row."""
    cap = caps.free_float_cap(caps.plain_cap(shares=caps.shares_from_thousands()))
    return prices.join(float_factors, "permno", "left").withColumn("float_cap", cap)


def float_constituents(
    prices: DataFrame, membership: DataFrame, float_factors: DataFrame
) -> DataFrame:
    """Return each index's member price rows with their membership period and free-float cap."""
    return with_float_caps(
        with_membership_periods(prices, membership, ["indno"], how="inner"),
        float_factors,
    )


def published_levels(constituents: DataFrame, divisors: DataFrame) -> DataFrame:
    """Compute the index's free-float cap and level on the date of each published divisor."""
    totals = constituents.groupBy("indno", F.col("date").alias("caldt")).agg(
        F.count("*").alias("n_constituents"), F.sum("float_cap").alias("float_cap")
    )
    joined = divisors.join(totals, ["indno", "caldt"], "left")
    return joined.fillna(0, ["n_constituents", "float_cap"]).selectExpr(
        *totals.columns, "divisor", "try_divide(float_cap, divisor) AS index_level"
    )


def chained_levels(
    panel: DataFrame, membership: DataFrame, base_level: float = BASE_LEVEL
) -> DataFrame:
    """Chain-link continuing members' price returns into index levels and implied divisors."""
    rows = with_membership_periods(panel, membership).withColumn(
        "is_member", in_membership_period()
    )
    valid_date = F.expr("IF(is_member AND market_cap > 0 AND adj_prc > 0, date, NULL)")
    security_window = series_window("permno")
    lagged = rows.withColumns(
        {
            "since": F.when(
                valid_date.isNotNull(), F.lag(valid_date).over(security_window)
            ),
            "old_cap": F.lag("market_cap").over(security_window),
            "move": F.try_divide("adj_prc", F.lag("adj_prc").over(security_window)),
        }
    )
    # A security's previous row may not be on the previous panel date, so group price ratios by
    # their start date. Only the latest group for each date can contain the continuing members.
    interval_totals = lagged.groupBy("date", "since").agg(
        F.expr("sum(market_cap) FILTER (WHERE is_member) AS cap"),
        F.count("*").alias("n"),
        stats.weighted_mean("move", "old_cap").alias("move"),
    )
    date_totals = interval_totals.groupBy("date").agg(
        stats.total("cap").alias("index_market_cap"),
        F.expr("max(struct(since, n, move)) AS latest"),
    )
    continuing = F.when(
        F.col("latest.since") == F.lag("date").over(series_window()), F.col("latest")
    )
    level = (
        F.product(F.coalesce("step.move", F.lit(1.0))).over(so_far(series_window()))
        * base_level
    )
    levels = date_totals.withColumn("step", continuing).select(
        "date",
        F.expr("coalesce(step.n, 0) AS n_continuing"),
        "index_market_cap",
        level.alias("index_level"),
    )
    return levels.withColumn("divisor", F.try_divide("index_market_cap", "index_level"))

"""Security-level weights, holdings, turnover and attribution for the rebalanced portfolio.

Dates and rebalance dates follow ``indices.portfolio``. Date-level values are computed on a
calendar with one row per date, which is then broadcast and joined to the member rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capweave.functions import caps
from capweave.functions.columns import record, explode_structs
from capweave.functions.dates import QUARTER_END_MONTHS, is_rebalance_month
from capweave.functions.series import before, is_first, so_far, series_window
from capweave.indices.membership import (
    in_membership_period,
    filter_members,
    with_membership_periods,
)
from capweave.operators.groups import with_date_aggregates
from capweave.operators.joins import broadcast_by_date
from capweave.operators.ordering import with_running_totals
from capweave.sources.scratch import materialize


def member_weights(panel: DataFrame, membership: DataFrame) -> DataFrame:
    """Return each member's ``cap`` and index ``weight`` on each date."""
    members = filter_members(panel, membership).select(
        "date", "permno", caps.plain_cap().alias("cap")
    )
    with_totals = with_date_aggregates(members, {"total": F.sum("cap")})
    return with_totals.selectExpr(
        "date", "permno", "cap", "try_divide(cap, total) AS weight"
    )


def capped_weights(weights: DataFrame, multiple: float = 3.0) -> DataFrame:
    """Cap positive weights at ``multiple`` times the equal weight and redistribute the excess.

    Iterative capping and redistribution scales all uncapped weights by a single factor. Capping
    the members above a given rank yields a candidate factor: the remaining allocation divided by
    the total uncapped weight. The true factor is the largest candidate, so no iteration is needed.
    """
    if multiple < 1:
        raise ValueError(
            f"weights limited to {multiple} times the equal weight cannot add up to 1"
        )
    positive_weights = materialize(
        weights.filter("weight > 0").select("date", "permno", "weight")
    )
    ranked = with_running_totals(
        positive_weights,
        ["date"],
        ["weight", "permno"],
        running={"rank": F.lit(1), "uncut": "weight"},
        overall={"n": F.lit(1)},
    )
    max_weight = F.lit(float(multiple)) / F.col("n")
    factor = (1 - (F.col("n") - F.col("rank")) * max_weight) / F.col("uncut")
    capping_params = ranked.groupBy("date").agg(
        F.max(max_weight).alias("ceiling"), F.max(factor).alias("factor")
    )
    return positive_weights.join(broadcast_by_date(capping_params), "date").selectExpr(
        "date", "permno", "weight", "least(ceiling, factor * weight) AS capped_weight"
    )


def held_weights(
    panel: DataFrame, membership: DataFrame, months: Sequence[int] = QUARTER_END_MONTHS
) -> DataFrame:
    """Return the portfolio weights at each close, with the rebalance date that set them."""
    rows = _with_member_caps(panel, membership)
    holdings = _effective_weights(rows, _rebalance_calendar(rows, months), "closing")
    return holdings.select("date", "permno", "rebalanced_on", "weight")


def return_attribution(
    panel: DataFrame, membership: DataFrame, months: Sequence[int] = QUARTER_END_MONTHS
) -> DataFrame:
    """Sum return contributions and count dates held and missing returns, by year and security."""
    rows = materialize(_with_member_caps(panel, membership))
    holdings = _effective_weights(rows, _rebalance_calendar(rows, months), "opening")
    holding_returns = holdings.join(
        rows.select("permno", "date", "retx"), ["permno", "date"], "left"
    )
    return holding_returns.groupBy(F.year("date").alias("year"), "permno").agg(
        F.expr("count(*) AS n_held"),
        F.expr("count_if(retx IS NULL) AS n_missing"),
        F.expr("coalesce(sum(weight * retx), 0) AS contribution"),
    )


def turnover(
    panel: DataFrame, membership: DataFrame, months: Sequence[int] = QUARTER_END_MONTHS
) -> DataFrame:
    """Compute one-way turnover and held, added and removed counts per rebalance after the first."""
    rows = materialize(_with_member_caps(panel, membership).drop("retx"))
    rebalances = (
        _rebalance_calendar(rows, months)
        .filter("rebalances")
        .select(
            "date",
            "total",
            F.lead("date").over(series_window()).alias("next_date"),
            is_first(series_window()).alias("is_first"),
        )
    )
    weights = (
        rows.join(broadcast_by_date(rebalances), "date")
        .withColumn("weight", F.try_divide("member_cap", "total"))
        .dropna(subset="weight")
    )
    # Emit each weight twice: as the new weight at its rebalance and as the old weight at the next.
    weight_entries = explode_structs(
        [
            record(date="date", new="weight", old=F.lit(None)),
            record(date="next_date", new=F.lit(None), old="weight"),
        ]
    )
    grouped = weights.select("permno", weight_entries).groupBy("date", "permno")
    changes = (
        grouped.agg(F.max("new").alias("new"), F.max("old").alias("old"))
        .groupBy("date")
        .agg(
            F.expr("count(new) AS n_held"),
            F.expr("count_if(old IS NULL) AS n_added"),
            F.expr("count_if(new IS NULL) AS n_removed"),
            F.expr("sum(abs(coalesce(new, 0) - coalesce(old, 0))) / 2 AS turnover"),
        )
    )
    return (
        rebalances.filter("NOT is_first")
        .select("date")
        .join(changes, "date", "left")
        .fillna(0)
    )


def _with_member_caps(panel: DataFrame, membership: DataFrame) -> DataFrame:
    """Return all panel rows with a ``member_cap`` column that is null for non-members."""
    member_cap = F.when(in_membership_period(), caps.plain_cap()).alias("member_cap")
    return with_membership_periods(panel, membership).select(
        "permno", "date", "retx", member_cap
    )


def _rebalance_calendar(df: DataFrame, months: Sequence[int]) -> DataFrame:
    """Return each date's ``total`` member cap and the rebalances in effect at open and close."""
    date_window = series_window()
    last_rebalance = F.last(
        F.when(F.col("rebalances"), F.struct("date", "total")), ignorenulls=True
    )
    return (
        df.groupBy("date")
        .agg(F.sum("member_cap").alias("total"))
        .withColumn(
            "rebalances", is_first(date_window) | is_rebalance_month("date", months)
        )
        .withColumn("opening", last_rebalance.over(before(date_window)))
        .withColumn("closing", last_rebalance.over(so_far(date_window)))
    )


def _effective_weights(
    df: DataFrame, calendar: DataFrame, rebalance_col: str
) -> DataFrame:
    """Return the rebalance weights in effect at each date's ``opening`` or ``closing``."""
    effective = calendar.selectExpr(
        "date", f"{rebalance_col}.date AS rebalanced_on", f"{rebalance_col}.total"
    )
    member_caps = df.selectExpr("permno", "date AS rebalanced_on", "member_cap")
    holdings = member_caps.join(
        broadcast_by_date(effective.filter("total <> 0")), "rebalanced_on"
    )
    weighted = holdings.selectExpr(
        "date", "permno", "rebalanced_on", "member_cap / total AS weight"
    )
    return weighted.dropna(subset="weight")

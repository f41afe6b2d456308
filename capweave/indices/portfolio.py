"""Returns of a portfolio that buys an index's members at their cap weights on rebalance dates.

Dates come from the panel. The portfolio rebalances on the first date and on every date in a
rebalance month. A position is held until the next rebalance, even if the security leaves the
index. Missing returns are treated as zero, and weights are not renormalized to compensate.

No weights table is built. Instead, a window over each security's history gives every row a
candidate purchase date and cap. Gains are aggregated by date and candidate purchase date, and the
actual purchase date is resolved on that much smaller result. The panel is therefore scanned once
and only needs to be partitioned by security.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capweave.functions import caps
from capweave.functions.columns import alias_columns, record, explode_structs
from capweave.functions.dates import QUARTER_END_MONTHS, is_rebalance_month
from capweave.functions.series import (
    before,
    null_first_row,
    growth,
    is_first,
    so_far,
    series_window,
)
from capweave.indices.market import official_series
from capweave.indices.membership import densify_by_index, in_membership_period, stays
from capweave.operators.checks import assert_unique_dates
from capweave.sources.schemas import require_columns

Schedules = Mapping[str, Sequence[int]]
InitialAllocation = Literal["invest", "cash"]

SCHEDULES = {"monthly": range(1, 13), "quarterly": QUARTER_END_MONTHS, "annual": (12,)}
PANEL_COLUMNS = ("permno", "date", "retx", "prc", "shrout", "market_cap")


def rebalanced_index(
    panel: DataFrame,
    membership: DataFrame,
    months: Sequence[int] = QUARTER_END_MONTHS,
    by: Sequence[str] = (),
    initial: InitialAllocation = "invest",
) -> DataFrame:
    """Compute ``n_constituents``, ``index_market_cap`` and the return ``ret_approx_b`` per date.

    Weights stay constant between rebalances. With ``initial="cash"`` the portfolio has a zero
    return until the first rebalance month instead of investing on the first date.
    """
    ledger = _build_ledger(
        _candidate_positions(panel, {"only": months}), membership, by, initial
    )
    ret = null_first_row("gain", series_window(*by)).alias("ret_approx_b")
    return ledger.select(*by, "date", "n_constituents", "index_market_cap", ret)


def compare_schedules(
    panel: DataFrame,
    membership: DataFrame,
    benchmark: DataFrame,
    schedules: Schedules = SCHEDULES,
) -> DataFrame:
    """Compute return, cumulative growth and benchmark tracking difference per schedule and date."""
    schedule_window = series_window("schedule")
    returns = _build_ledger(_candidate_positions(panel, schedules), membership).select(
        "schedule",
        "date",
        null_first_row("gain", schedule_window).alias("portfolio_return"),
    )
    with_growth = returns.withColumn(
        "growth", growth("portfolio_return", schedule_window)
    )
    return with_growth.join(
        official_series(benchmark, "sprtrn"), "date", "left"
    ).selectExpr(*with_growth.columns, "portfolio_return - sprtrn AS tracking_gap")


def self_financing_portfolio(
    panel: DataFrame, membership: DataFrame, months: Sequence[int] = QUARTER_END_MONTHS
) -> DataFrame:
    """Compute the value and return of one unit invested, with weight drift between rebalances."""
    holding_window = before(series_window("permno", "bought_on"))
    drift = F.coalesce(F.product(F.col("retx") + 1).over(holding_window), F.lit(1.0))
    positions = _candidate_positions(panel, {"only": months}).withColumn(
        "stake", F.col("stake") * drift
    )

    period_window = so_far(series_window("bought_on"))
    # Detect a total loss by counting worthless holdings, as the gains may not sum to exactly -1.
    is_total_loss = (F.col("n_bought") > 0) & (
        F.sum("n_lost").over(period_window) == F.col("n_bought")
    )
    multiple = F.when(is_total_loss, 0.0).otherwise(
        F.sum("gain").over(period_window) + 1
    )
    periods = _build_ledger(positions, membership).withColumn("multiple", multiple)

    prior_growth = F.product(F.when(F.col("rebalances"), F.col("multiple"))).over(
        before(series_window())
    )
    value = F.coalesce(prior_growth, F.lit(1.0)) * F.col("multiple")
    ret = (
        F.try_divide("portfolio_value", F.lag("portfolio_value").over(series_window()))
        - 1
    )
    portfolio_values = periods.select("date", value.alias("portfolio_value"))
    return portfolio_values.withColumn("portfolio_return", ret)


def _candidate_positions(panel: DataFrame, schedules: Schedules) -> DataFrame:
    """Find the candidate purchase date (``bought_on``) and cap (``stake``) per row and schedule.

    Both come from the security's latest preceding row in a rebalance month, falling back to its
    first row, which may be on the panel's first date.
    """
    require_columns(panel, PANEL_COLUMNS, "the panel")
    rows = assert_unique_dates(panel, ["permno"]).withColumn("cap", caps.plain_cap())
    preceding_window = before(series_window("permno"))
    candidate = F.struct("date", "cap")

    def last_purchase(months: Sequence[int]) -> Column:
        scheduled = F.last(
            F.when(is_rebalance_month("date", months), candidate), ignorenulls=True
        )
        return F.coalesce(
            scheduled.over(preceding_window), F.first(candidate).over(preceding_window)
        )

    purchases = {
        f"purchase_{i}": last_purchase(months)
        for i, months in enumerate(schedules.values())
    }
    variants = [
        {
            "schedule": F.lit(name),
            "scheduled": is_rebalance_month("date", months),
            "bought_on": f"{column}.date",
            "stake": f"{column}.cap",
        }
        for column, (name, months) in zip(purchases, schedules.items())
    ]
    schedule_columns = (
        alias_columns(variants[0])
        if len(variants) == 1
        else [explode_structs(record(**v) for v in variants)]
    )
    with_purchases = rows.withColumns(purchases)
    return with_purchases.select(
        "permno", "date", "retx", "cap", "market_cap", *schedule_columns
    )


def _build_ledger(
    positions: DataFrame,
    membership: DataFrame,
    by: Sequence[str] = (),
    initial: InitialAllocation = "invest",
) -> DataFrame:
    """Aggregate positions to one row per schedule, index and date.

    ``gain`` is the date's profit as a fraction of the amount invested on ``bought_on``, the
    previous rebalance date. Of the ``n_bought`` holdings, ``n_lost`` became worthless on this date.
    """
    if initial not in ("invest", "cash"):
        raise ValueError(f"initial must be 'invest' or 'cash', not {initial!r}")
    schedule_window = series_window("schedule", *by)
    is_rebalance = F.col("scheduled") | (
        is_first(schedule_window) & F.lit(initial == "invest")
    )
    rebalance_state = F.when(
        F.col("rebalances"), F.struct("date", "member_cap", "n_priced")
    )
    return (
        _daily_totals(positions, membership, by)
        .withColumn("rebalances", is_rebalance)
        .withColumn(
            "held",
            F.last(rebalance_state, ignorenulls=True).over(before(schedule_window)),
        )
        .selectExpr(
            "schedule",
            *by,
            "date",
            "rebalances",
            "coalesce(n_constituents, 0) AS n_constituents",
            "coalesce(index_market_cap, 0) AS index_market_cap",
            "held.date AS bought_on",
            "held.n_priced AS n_bought",
            "coalesce(try_divide(by_purchase[held.date].profit, held.member_cap), 0) AS gain",
            "coalesce(by_purchase[held.date].n_lost, 0) AS n_lost",
        )
    )


def _daily_totals(
    positions: DataFrame, membership: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute each date's member totals, plus profit and ``n_lost`` by candidate purchase date."""
    periods = stays(membership, by).withColumnRenamed("permno", "member")
    join_condition = (F.col("permno") == F.col("member")) & (
        in_membership_period("date") | in_membership_period("bought_on")
    )
    rows = positions.join(periods, join_condition, "left").withColumns(
        {
            "is_member": in_membership_period("date"),
            "is_held": in_membership_period("bought_on"),
        }
    )
    axis = ["schedule", "scheduled", "date"]
    purchase_totals = rows.groupBy(
        *by, *axis, F.expr("IF(is_held, bought_on, NULL) AS bought_on")
    ).agg(
        F.expr("count_if(is_member) AS n_constituents"),
        F.expr("count_if(is_member AND cap <> 0) AS n_priced"),
        F.expr("sum(market_cap) FILTER (WHERE is_member) AS index_market_cap"),
        F.expr("sum(cap) FILTER (WHERE is_member) AS member_cap"),
        F.expr("sum(stake * retx) AS profit"),
        F.expr("count_if(stake <> 0 AND retx = -1) AS n_lost"),
    )
    map_entry_sql = (
        "IF(bought_on IS NULL, NULL, struct(bought_on, struct(profit, n_lost)))"
    )
    sum_columns = ("n_constituents", "n_priced", "index_market_cap", "member_cap")
    date_totals = purchase_totals.groupBy(*by, *axis).agg(
        *(F.sum(name).alias(name) for name in sum_columns),
        F.expr(f"map_from_entries(collect_list({map_entry_sql})) AS by_purchase"),
    )
    return densify_by_index(date_totals, membership, by, axis)

"""Adjustments to published divisors for announced corporate actions and membership changes.

This follows the index provider's methodology, which is driven by announcements and divisor
publication dates. ``indices.corporate_actions`` infers the actions from prices instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capweave.functions import caps, stats
from capweave.functions.bloom import might_match
from capweave.functions.columns import record, explode_structs
from capweave.functions.series import series_window
from capweave.indices.divisor import float_constituents, with_float_caps
from capweave.operators.joins import union_by_name
from capweave.operators.ordering import with_running_totals
from capweave.sources.scratch import materialize, release

SPLIT = "split"
PAYOUT_ACTIONS = ("special_dividend", "spinoff")

_PERIOD_KEYS = ["indno", "caldt"]
_HOLDING_KEYS = [*_PERIOD_KEYS, "permno"]


def announced_adjustments(
    prices: DataFrame,
    membership: DataFrame,
    float_factors: DataFrame,
    divisors: DataFrame,
    announcements: DataFrame,
) -> DataFrame:
    """Build a journal of divisor adjustments between each index's consecutive ``caldt`` dates.

    Returns one row per index, date, security and ``action``, with the change in free-float cap:

    * ``addition``: a constituent on the next date only; adds its cap on ``caldt``, falling back
      to its cap on the next date.
    * ``removal``: a constituent on ``caldt`` only; subtracts its cap.
    * ``split``: a constituent on both dates; leaves the cap unchanged.
    * ``special_dividend``, ``spinoff``: a constituent on both dates; subtracts the payout on its
      free-float shares.

    Null changes are treated as 0. Entries apply in order of action and then security, and each
    adjusts the divisor in proportion to its change in the index cap. If the divisor or index cap
    is null or zero, ``divisor_before`` and ``divisor_after`` are null.
    """
    constituents = float_constituents(prices, membership, float_factors)
    holdings = materialize(_period_holdings(constituents, divisors))
    cap_changes = union_by_name(
        [
            _addition_adjustments(
                holdings.filter("NOT at_start"), prices, float_factors
            ),
            holdings.filter("NOT at_end").selectExpr(
                *_HOLDING_KEYS, "'removal' AS action", "-start_cap AS cap_change"
            ),
            _action_adjustments(holdings.filter("at_start AND at_end"), announcements),
        ]
    )
    index_caps = holdings.groupBy(*_PERIOD_KEYS).agg(
        stats.total("start_cap").alias("float_cap")
    )
    opening_values = index_caps.join(divisors, _PERIOD_KEYS)
    entries = materialize(
        cap_changes.fillna(0, "cap_change").join(opening_values, _PERIOD_KEYS)
    )
    release(holdings)
    journal = with_running_totals(
        entries, _PERIOD_KEYS, ["action", "permno"], {"moved": "cap_change"}
    )
    return journal.selectExpr(
        *cap_changes.columns,
        "nullif(divisor, 0) * (1 + try_divide(moved - cap_change, float_cap)) AS divisor_before",
        "nullif(divisor, 0) * (1 + try_divide(moved, float_cap)) AS divisor_after",
    )


def _period_holdings(constituents: DataFrame, divisors: DataFrame) -> DataFrame:
    """Return the constituents at the start or end of each period between two divisor dates."""
    index_window = series_window("indno", date="caldt")
    divisor_dates = divisors.select(
        "indno",
        F.col("caldt").alias("date"),
        F.lag("caldt").over(index_window).alias("earlier"),
        F.lead("caldt").over(index_window).alias("later"),
    )
    periods = [
        record(caldt="date", until="later", starts=F.lit(True)),
        record(caldt="earlier", until="date", starts=F.lit(False)),
    ]
    float_shares = caps.free_float_cap(caps.shares_from_thousands()).alias("shares")
    boundary_holdings = constituents.join(divisor_dates, ["indno", "date"]).select(
        "indno", "permno", "float_cap", float_shares, explode_structs(periods)
    )
    return (
        boundary_holdings.dropna(subset=["caldt", "until"])
        .groupBy(*_HOLDING_KEYS, "until")
        .agg(
            F.expr("max(starts) AS at_start"),
            F.expr("NOT min(starts) AS at_end"),
            F.expr("max(IF(starts, float_cap, NULL)) AS start_cap"),
            F.expr("max(IF(starts, NULL, float_cap)) AS end_cap"),
            F.expr("max(IF(starts, shares, NULL)) AS start_shares"),
        )
    )


def _addition_adjustments(
    additions: DataFrame, prices: DataFrame, float_factors: DataFrame
) -> DataFrame:
    """Compute cap changes for additions, Bloom-filtering prices to shuffle only likely matches."""
    bloom_predicate = might_match(
        additions.select("permno", "caldt"), ["permno", "date"], additions.count()
    )
    start_caps = with_float_caps(
        prices.filter(bloom_predicate), float_factors
    ).withColumnRenamed("date", "caldt")
    return additions.join(start_caps, ["permno", "caldt"], "left").selectExpr(
        *_HOLDING_KEYS,
        "'addition' AS action",
        "coalesce(float_cap, end_cap) AS cap_change",
    )


def _action_adjustments(
    retained_holdings: DataFrame, announcements: DataFrame
) -> DataFrame:
    """Compute cap changes from announced corporate actions on retained constituents.

    Payouts use the share count at period start, adjusted for splits through the payout's ex-date.
    Announcements are deduplicated; those lacking a date or a positive ratio or amount are ignored.
    """
    normalized = announcements.withColumn("kind", F.lower(F.trim("kind")))
    is_split = F.col("kind") == SPLIT
    action_value = F.when(is_split, F.col("ratio")).when(
        F.col("kind").isin(*PAYOUT_ACTIONS), F.col("amount")
    )
    daily_actions = (
        normalized.filter(action_value > 0)
        .distinct()
        .groupBy("permno", "exdt", "kind")
        .agg(
            F.product(F.when(is_split, F.col("ratio")).otherwise(1)).alias("ratio"),
            F.sum(F.when(~is_split, F.col("amount"))).alias("amount"),
        )
    )
    period_actions = retained_holdings.join(daily_actions, "permno").filter(
        "caldt < exdt AND exdt <= until"
    )
    cumulative_split_ratio = F.product("ratio").over(
        Window.partitionBy(*_HOLDING_KEYS).orderBy("exdt")
    )
    payouts = period_actions.withColumn(
        "paid", F.col("amount") * F.col("start_shares") * cumulative_split_ratio
    )
    by_action = payouts.groupBy(*_HOLDING_KEYS, F.col("kind").alias("action"))
    return by_action.agg(F.expr("-sum(paid) AS cap_change"))

"""Sensitivity of the market indices to panel construction choices.

Each analysis computes all its variants in a single pass over the prices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capweave.functions import caps
from capweave.functions.columns import record, explode_structs
from capweave.functions.delisting import return_treatments
from capweave.functions.periods import period_ordinal
from capweave.functions.series import growth, series_window
from capweave.indices.market import market_indices, official_series, drop_first_date
from capweave.operators.joins import align_series
from capweave.operators.timeseries import value_periods_ago
from capweave.securities.panel import COMMON_SHARE_CODES, ELIGIBLE_SHARE_CODES

UNIVERSES = {
    "common": COMMON_SHARE_CODES,
    "standard": ELIGIBLE_SHARE_CODES,
    "all": None,
}


def universe_indices(
    panel: DataFrame,
    benchmark: DataFrame,
    universes: Mapping[str, Sequence[int] | None] = UNIVERSES,
) -> DataFrame:
    """Compute market indices per universe, with ``vw_gap`` against the official return.

    ``universes`` maps names to share codes, where None selects every row. ``panel`` must cover all
    the universes. A weight applies only if the security was in the same universe the month before.
    """
    conditions = {
        name: F.lit(True) if codes is None else F.col("shrcd").isin(*codes)
        for name, codes in universes.items()
    }
    caps_df = panel.withColumns(
        {"cap": caps.signed_cap(), "month": period_ordinal("date", "ME")}
    )
    weighted_df = caps_df.withColumns(
        {
            f"weight_{i}": value_periods_ago(
                F.when(is_member, F.col("cap")), ["permno"], "month"
            )
            for i, is_member in enumerate(conditions.values())
        }
    )
    variants = explode_structs(
        record(universe=F.when(is_member, name), weight=f"weight_{i}")
        for i, (name, is_member) in enumerate(conditions.items())
    )
    members_df = weighted_df.select("date", "ret", "retx", "cap", variants)
    indices_df = drop_first_date(market_indices(members_df, ["universe"]), ["universe"])
    official_df = official_series(benchmark, "vwretd")
    return align_series(
        indices_df, official_df, suffix="_official", how="left"
    ).selectExpr(
        "universe",
        "date",
        "totcnt",
        "ewretd",
        "vwretd",
        "vwretd - vwretd_official AS vw_gap",
    )


def delisting_bias(eligible_df: DataFrame) -> DataFrame:
    """Compute the equal-weighted return and cumulative growth per delisting-return treatment.

    ``eligible_df`` holds the panel rows before any treatment, as returned by ``eligible_rows``.
    """
    treatment_aggs = F.array(
        *(
            record(treatment=F.lit(name), n_returns=F.count(ret), ewretd=F.avg(ret))
            for name, ret in return_treatments().items()
        )
    )
    per_date_df = eligible_df.groupBy("date").agg(treatment_aggs.alias("outcomes"))
    indices_df = per_date_df.select("date", F.inline("outcomes"))
    growth_col = growth("ewretd", series_window("treatment")).alias("growth")
    return indices_df.select("treatment", "date", "n_returns", "ewretd", growth_col)

"""Two methods for approximating the benchmark index from its constituents.

Method A tracks the constituents' total market cap, so it jumps whenever membership changes.
Method B is the return of a quarterly rebalanced portfolio (see ``indices.portfolio``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capweave.functions.series import (
    growth,
    level_from_returns,
    pct_change,
    rebase,
    series_window,
)
from capweave.indices.market import official_series
from capweave.indices.portfolio import rebalanced_index
from capweave.operators.reshape import move_to_front
from capweave.sources.schemas import require_columns

OFFICIAL_COLUMNS = ("caldt", "spindx", "sprtrn")
METHOD_A_COLUMNS = (
    "date",
    "spindx",
    "sprtrn",
    "index_market_cap",
    "n_constituents",
    "index_market_cap_norm",
    "ret_approx_a",
    "cumret_approx_a",
    "index_cumret",
)


def method_a(index_caps: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rebase total constituent cap to the official level and add simple and cumulative returns.

    The benchmark is inner-joined first, so returns span any dates missing from it. Extra columns
    in ``index_caps`` are kept at the end.
    """
    require_columns(benchmark, OFFICIAL_COLUMNS, "the benchmark")
    date_window = series_window()
    joined = official_series(benchmark, "spindx", "sprtrn").join(index_caps, "date")
    returns = joined.withColumns(
        {
            "index_market_cap_norm": rebase("index_market_cap", "spindx", date_window),
            "ret_approx_a": pct_change("index_market_cap", date_window),
            "index_cumret": growth("sprtrn", date_window),
        }
    )
    cumulative_returns = returns.withColumn(
        "cumret_approx_a", growth("ret_approx_a", date_window)
    )
    return move_to_front(cumulative_returns, METHOD_A_COLUMNS)


def compute_both_methods(
    panel: DataFrame, membership: DataFrame, benchmark: DataFrame
) -> DataFrame:
    """Compute the Method A columns and ``ret_approx_b`` in a single pass over the panel."""
    return method_a(rebalanced_index(panel, membership), benchmark)


def compare_methods(approximations: DataFrame) -> DataFrame:
    """Compute return differences and chain-linked index levels for the two methods."""
    date_window = series_window()
    return approximations.select(
        "date",
        "spindx",
        F.expr("ret_approx_b - sprtrn AS diff"),
        F.expr("ret_approx_a - ret_approx_b AS diff_a_less_b"),
        growth("ret_approx_b", date_window).alias("cumret_approx_b"),
        level_from_returns("ret_approx_a", "spindx", date_window).alias("level_a"),
        level_from_returns("ret_approx_b", "spindx", date_window).alias("level_b"),
    )

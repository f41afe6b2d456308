"""Equal-weighted and value-weighted indices, for the total market or by group."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capweave.functions import caps, stats
from capweave.functions.columns import all_not_null, alias_columns
from capweave.functions.periods import period_ordinal
from capweave.functions.series import is_first, series_window
from capweave.operators.checks import assert_unique_dates
from capweave.operators.joins import align_series
from capweave.operators.timeseries import value_periods_ago
from capweave.sources.schemas import require_columns

MissingReturns = Literal["skip", "zero"]

PANEL_COLUMNS = ("permno", "date", "ret", "retx", "altprc", "shrout")
OFFICIAL_COLUMNS = ("caldt", "vwretd", "vwretx", "totval", "ewretd", "ewretx", "totcnt")


def official_series(benchmark: DataFrame, *columns: str) -> DataFrame:
    """Return the benchmark keyed by ``date``, with the given columns (all by default)."""
    renamed = benchmark.withColumnRenamed("caldt", "date")
    return renamed.select("date", *columns) if columns else renamed


def with_prior_cap(
    panel: DataFrame,
    cap: Column | None = None,
    freq: str = "ME",
    check_repeats: bool = False,
) -> DataFrame:
    """Add each row's ``cap`` and its ``weight``, the cap of the previous calendar period.

    The cap is signed by default, so a midpoint price gives a negative weight. The weight is null
    if the previous period is missing.
    """
    cap = caps.signed_cap() if cap is None else cap
    rows = panel.withColumns({"cap": cap, "_period": period_ordinal("date", freq)})
    if check_repeats:
        rows = assert_unique_dates(rows, ["permno"], period="_period")
    weight = value_periods_ago("cap", ["permno"], "_period")
    return rows.withColumn("weight", weight).drop("_period")


def equal_weighted_measures() -> dict[str, Column]:
    """Return aggregates for the mean returns with and without dividends and the security count."""
    return {"ewretd": F.avg("ret"), "ewretx": F.avg("retx"), "totcnt": F.count("*")}


def value_weighted_measures(missing: MissingReturns = "skip") -> dict[str, Column]:
    """Return aggregates for the weighted returns and current total cap of ``with_prior_cap`` rows.

    A security with a weight but a null return is excluded, unless ``missing="zero"``, which treats
    the return as zero.
    """
    if missing not in ("skip", "zero"):
        raise ValueError(f"missing must be 'skip' or 'zero', not {missing!r}")

    def weighted_return(return_col: str) -> Column:
        return stats.weighted_mean(
            return_col if missing == "skip" else F.zeroifnull(return_col), "weight"
        )

    return {
        "vwretd": weighted_return("ret"),
        "vwretx": weighted_return("retx"),
        "totval": stats.total("cap"),
    }


def drop_first_date(index: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Drop each series' first date, which only supplies weights."""
    flagged = index.withColumn("_first", is_first(series_window(*by)))
    return flagged.filter("NOT _first").drop("_first")


def equal_weighted_index(panel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``ewretd``, ``ewretx`` and ``totcnt`` for every date."""
    return _aggregate_by_date(panel, by, equal_weighted_measures())


def value_weighted_index(
    panel: DataFrame,
    by: Sequence[str] = (),
    cap: Column | None = None,
    freq: str = "ME",
    missing: MissingReturns = "skip",
) -> DataFrame:
    """Compute ``vwretd``, ``vwretx`` and ``totval`` for every date except the first."""
    index = _aggregate_by_date(
        with_prior_cap(panel, cap, freq), by, value_weighted_measures(missing)
    )
    return drop_first_date(index, by)


def market_indices(weighted_panel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute both indices in one pass over ``with_prior_cap`` rows, including the first date."""
    return _aggregate_by_date(
        weighted_panel, by, value_weighted_measures() | equal_weighted_measures()
    )


def compare_with_benchmark(
    panel: DataFrame, benchmark: DataFrame, freq: str = "ME"
) -> DataFrame:
    """Join the official series to the recomputed series, which are suffixed ``_manual``."""
    require_columns(panel, PANEL_COLUMNS, "the panel")
    require_columns(benchmark, OFFICIAL_COLUMNS, "the benchmark")
    recomputed = market_indices(with_prior_cap(panel, freq=freq, check_repeats=True))
    return align_series(official_series(benchmark), drop_first_date(recomputed))


def _aggregate_by_date(
    df: DataFrame, by: Sequence[str], measures: dict[str, Column]
) -> DataFrame:
    return (
        df.filter(all_not_null(by)).groupBy(*by, "date").agg(*alias_columns(measures))
    )

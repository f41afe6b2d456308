"""Incrementally refresh both market indices for the months affected by price updates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from capweave.functions.dates import DateLike, in_date_range
from capweave.functions.periods import first_day_of_month, period_ordinal
from capweave.indices.market import market_indices, with_prior_cap, drop_first_date
from capweave.securities.panel import build_panel, filter_with_lookback
from capweave.securities.updates import read_current_prices
from capweave.sources.layered import LayeredTable, UpsertTable
from capweave.sources.schemas import MARKET_INDICES
from capweave.sources.tables import literal_table

RESTATED_COLUMNS = ("vwretd", "ewretd", "totcnt")


@dataclass(frozen=True)
class MarketIndexStore:
    """Market indices from ``start`` through ``end``, stored at ``path``.

    The first date is stored but dropped on load, because a later refresh may add or remove months
    and change which date is first.
    """

    path: str
    names: DataFrame
    delistings: DataFrame
    start: DateLike | None = None
    end: DateLike | None = None

    def exists(self) -> bool:
        """Return whether the table has been built."""
        return self._table.exists()

    def build(self, prices: DataFrame) -> None:
        """Compute the indices for all months and overwrite the table."""
        indices = _compute_indices(self._in_window(prices), self.names, self.delistings)
        self._table.replace(self._as_next_revision(indices))

    def refresh(self, prices: DataFrame, changes: DataFrame) -> None:
        """Recompute the months affected by ``changes`` from the current ``prices``.

        Reads prices only for the affected months and the month before each, and writes only the
        affected months.
        """
        months = affected_months(self._in_window(changes))
        if not months:
            return
        recomputed = compute_indices_for_months(
            self._in_window(prices), self.names, self.delistings, months
        )
        # A tombstone (null date) supersedes a month's earlier rows even if it has no new rows.
        tombstones = literal_table(prices.sparkSession, month=months)
        rows = recomputed.unionByName(tombstones, allowMissingColumns=True)
        self._table.append(self._as_next_revision(rows))

    def load(self) -> DataFrame:
        """Read the stored indices, excluding the first date."""
        live_rows = self._table.read().dropna(subset="date")
        return drop_first_date(live_rows.select(*MARKET_INDICES.names))

    @cached_property
    def _table(self) -> LayeredTable:
        schema = (
            StructType([*MARKET_INDICES]).add("month", "long").add("revision", "long")
        )
        return LayeredTable(
            self.names.sparkSession,
            self.path,
            schema,
            ["month"],
            _filter_latest_revision,
        )

    def _in_window(self, prices: DataFrame) -> DataFrame:
        return filter_with_lookback(prices, self.start, self.end)

    def _as_next_revision(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("revision", F.lit(self._table.snapshot().version + 1))


def affected_months(changes: DataFrame) -> list[int]:
    """Return the ordinals of each changed month and the next month, whose weights depend on it."""
    changed_months = changes.agg(F.collect_set(period_ordinal("date", "ME"))).first()[0]
    return sorted({month + offset for month in changed_months for offset in (0, 1)})


def compute_indices_for_months(
    prices: DataFrame, names: DataFrame, delistings: DataFrame, months: Sequence[int]
) -> DataFrame:
    """Compute both indices for ``months``, reading prices with a one-month lookback."""
    required_months = sorted({month - offset for month in months for offset in (0, 1)})
    rows = prices.filter(period_ordinal("date", "ME").isin(required_months))
    if required_months:
        # The month filter implies this date range, but only the range can prune Parquet row groups.
        bounds = first_day_of_month(required_months[0]), first_day_of_month(
            required_months[-1] + 1
        )
        rows = rows.filter(in_date_range("date", *bounds))
    return _compute_indices(rows, names, delistings).filter(
        F.col("month").isin(list(months))
    )


def restatements(
    prices: UpsertTable, since_version: int, names: DataFrame, delistings: DataFrame
) -> DataFrame:
    """Compare both indices between an earlier (``old_``) and the latest (``new_``) price version.

    Returns one row per date in the months affected by later versions. Other months are unchanged
    and are not computed. If a date is missing from one version, its values and the change are null.
    """
    latest_version = prices.snapshot().version
    months = affected_months(prices.changes(since_version).select("new.date"))

    def compute_at_version(prefix: str, version: int) -> DataFrame:
        indices = compute_indices_for_months(
            read_current_prices(prices, version), names, delistings, months
        )
        return indices.selectExpr(
            "date", *(f"{name} AS {prefix}_{name}" for name in RESTATED_COLUMNS)
        )

    comparison_columns = (
        column
        for name in RESTATED_COLUMNS
        for column in (
            f"old_{name}",
            f"new_{name}",
            f"new_{name} - old_{name} AS {name}_change",
        )
    )
    joined = compute_at_version("old", since_version).join(
        compute_at_version("new", latest_version), "date", "full"
    )
    return joined.selectExpr("date", *comparison_columns)


def _compute_indices(
    prices: DataFrame, names: DataFrame, delistings: DataFrame
) -> DataFrame:
    panel = with_prior_cap(build_panel(prices, names, delistings))
    return market_indices(panel).withColumn("month", period_ordinal("date", "ME"))


def _filter_latest_revision(rows: DataFrame, month: Sequence[str]) -> DataFrame:
    latest_revision = F.max("revision").over(Window.partitionBy(*month))
    return (
        rows.withColumn("_last", latest_revision)
        .filter("revision = _last")
        .drop("_last")
    )

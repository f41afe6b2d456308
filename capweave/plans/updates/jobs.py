"""Jobs that incrementally update stored tables from vendor deliveries.

Each job initialises its table from the price history unless it already exists in ``data_dir``.
Reruns with the same ``data_dir`` only apply the deliveries. The index refresh does not persist
prices, so it requires ``msf_updates`` to contain all deliveries since the initial load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from capweave.functions.dates import DateLike
from capweave.indices.refresh import MarketIndexStore, restatements
from capweave.plans.inputs import EXTRACT_END, EXTRACT_START
from capweave.securities import updates
from capweave.sources.layered import UpsertTable, layered_path
from capweave.sources.scratch import create_scratch_folder
from capweave.sources.tables import read_source


def price_updates_upsert(
    spark: SparkSession, source_dir: str, data_dir: str | None = None
) -> DataFrame:
    """Upsert deliveries into the price table, applying inserts, corrections and withdrawals.

    Returns the active rows. The most recently issued version of a row takes precedence, regardless
    of arrival order. Only the deliveries are written.
    """
    table = _init_price_table(spark, source_dir, data_dir, "prices")
    table.append(read_source(spark, source_dir, "msf_updates"))
    return updates.read_current_prices(table)


def price_table_versions(
    spark: SparkSession,
    source_dir: str,
    data_dir: str | None = None,
    drill: bool = True,
) -> DataFrame:
    """Publish each month's deliveries as a price table version, for reproducible analysis.

    Version 0 is the initial load, and each issue month adds a version. The latest is then
    compacted. Returns one row per version and date, read back from the table. ``drill`` exercises
    failure recovery: the last version is staged but not committed, and publishing is then retried.
    """
    table = _init_price_table(spark, source_dir, data_dir, "monthly_prices")
    deliveries = read_source(spark, source_dir, "msf_updates")
    if drill:
        updates.publish_months(table, deliveries, hold_back=1)
    updates.publish_months(table, deliveries)
    table.compact()
    return updates.build_version_report(table)


def price_revision_log(
    spark: SparkSession, source_dir: str, data_dir: str | None = None, since: int = 0
) -> DataFrame:
    """Return a change log of the price rows added, corrected or withdrawn in each monthly version.

    There is one row per version after ``since``, security and date, with the changed columns and
    the old and new return. Use it to see what has changed since the version an analysis ran on.
    """
    table = _init_price_table(spark, source_dir, data_dir, "monthly_prices")
    updates.publish_months(table, read_source(spark, source_dir, "msf_updates"))
    return updates.build_revision_log(table, since)


def index_restatements(
    spark: SparkSession,
    source_dir: str,
    data_dir: str | None = None,
    as_of: DateLike = EXTRACT_END,
) -> DataFrame:
    """Recompute the market indices from an earlier price table version and report restatements.

    That version includes deliveries issued through the end of the ``as_of`` month. Returns one row
    per date in the months affected by later deliveries, with the original and current values of
    both returns and the security count. Use it to check whether published figures are still valid.
    """
    table = _init_price_table(spark, source_dir, data_dir, "monthly_prices")
    updates.publish_months(table, read_source(spark, source_dir, "msf_updates"))
    lookups = (
        read_source(spark, source_dir, name) for name in ("msenames", "msedelist")
    )
    return restatements(table, updates.get_version_for_month(table, as_of), *lookups)


def incremental_index_refresh(
    spark: SparkSession,
    source_dir: str,
    data_dir: str | None = None,
    start: DateLike = EXTRACT_START,
    end: DateLike = "2024-03-31",
) -> DataFrame:
    """Refresh the stored market indices, recomputing only the months affected by deliveries.

    Returns one row per date. The result matches a full rebuild from the merged prices.
    """
    store = MarketIndexStore(
        layered_path(
            data_dir or create_scratch_folder(spark), f"market_indices_{start}_{end}"
        ),
        read_source(spark, source_dir, "msenames"),
        read_source(spark, source_dir, "msedelist"),
        start,
        end,
    )
    prices = read_source(spark, source_dir, "msf")
    deliveries = read_source(spark, source_dir, "msf_updates")
    if not store.exists():
        store.build(prices)
    store.refresh(updates.apply_deliveries(prices, deliveries), changes=deliveries)
    return store.load()


def _init_price_table(
    spark: SparkSession, source_dir: str, data_dir: str | None, name: str
) -> UpsertTable:
    table = updates.open_price_table(
        spark, layered_path(data_dir or create_scratch_folder(spark), name)
    )
    if not table.exists():
        updates.load_history(table, read_source(spark, source_dir, "msf"))
    return table

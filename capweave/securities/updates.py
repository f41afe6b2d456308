"""Apply incremental vendor deliveries: inserts, corrections and withdrawals.

The stored price table keeps the latest version for each security and date, along with its
``issued_at`` and ``update_id``. Withdrawals are kept as tombstones, so a late-arriving older
version cannot restore the row. Merges are therefore idempotent and order-independent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capweave.functions import caps, stats
from capweave.functions.dates import DateLike, as_date
from capweave.functions.periods import first_day_of_month, period_ordinal
from capweave.sources.layered import Snapshot, UpsertTable, deduplicate_by_precedence
from capweave.sources.layers import Layer
from capweave.sources.schemas import PRICE_DELIVERIES, PRICES

# Stored layers are sorted by this key, which enables data skipping for date filters.
PRICE_KEY = ["date", "permno"]
PRECEDENCE_COLUMNS = ["issued_at", "update_id"]


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the most recently issued version of each price row, breaking ties by latest arrival."""
    return deduplicate_by_precedence(versions, PRICE_KEY, PRECEDENCE_COLUMNS)


def apply_deliveries(prices: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Merge deliveries into the prices without persisting the result."""
    unchanged = prices.join(
        deliveries.select(*PRICE_KEY).distinct(), PRICE_KEY, "left_anti"
    )
    upserts = get_latest_versions(deliveries).filter("NOT withdrawn")
    return upserts.select(*prices.columns).unionByName(unchanged)


def open_price_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the price table at ``path``, which need not exist yet. ``append`` upserts deliveries."""
    return UpsertTable(spark, path, PRICE_DELIVERIES, PRICE_KEY, PRECEDENCE_COLUMNS)


def load_history(table: UpsertTable, prices: DataFrame) -> None:
    """Overwrite the table with the full price history. Any delivery takes precedence over it."""
    default_metadata = {
        "update_id": F.lit(None),
        "issued_at": F.lit(None),
        "withdrawn": F.lit(False),
    }
    table.replace(prices.withColumns(default_metadata))


def read_current_prices(table: UpsertTable, version: int | None = None) -> DataFrame:
    """Read the active (not withdrawn) rows, each with its source ``update_id``, if any.

    Reads the given table version, or the latest by default.
    """
    return (
        table.read(version).filter("NOT withdrawn").select(*PRICES.names, "update_id")
    )


def stage_months(table: UpsertTable, deliveries: DataFrame) -> dict[int, Layer]:
    """Stage one layer per issue month after the last published month, in a single pass.

    Published versions are immutable, so late-arriving deliveries for a published month are included
    in the first new month, or deferred if there is none.
    """
    issue_month = period_ordinal("issued_at", "MS")
    last_published = table.snapshot().label
    if last_published is None:
        return table.stage_parts(deliveries, issue_month)
    new_rows = deliveries.filter(issue_month > last_published)
    first_new_month = new_rows.agg(F.min(issue_month)).first()[0]
    if first_new_month is None:
        return {}
    applied_ids = table.read().select("update_id").dropna()
    late_rows = get_latest_versions(
        deliveries.filter(issue_month <= last_published)
    ).join(applied_ids, "update_id", "anti")
    return table.stage_parts(
        new_rows.unionByName(late_rows), F.greatest(issue_month, F.lit(first_new_month))
    )


def publish_months(
    table: UpsertTable, deliveries: DataFrame, hold_back: int = 0
) -> None:
    """Commit each month's deliveries as a new table version, skipping months already published.

    The latest ``hold_back`` months are staged but not committed, to simulate an interrupted run.
    """
    staged = sorted(stage_months(table, deliveries).items())
    for month, layer in staged[: max(len(staged) - hold_back, 0)]:
        table.commit(layer, label=month)


def get_version_for_month(table: UpsertTable, as_of: DateLike) -> int:
    """Return the latest monthly version up to the ``as_of`` month, or else the initial load."""
    for snapshot in map(Snapshot.of, reversed(table.log)):
        if snapshot.label is None or first_day_of_month(snapshot.label) <= as_date(
            as_of
        ):
            return snapshot.version
    raise LookupError(f"{table.log.path} has no version as early as {as_of}")


def build_revision_log(table: UpsertTable, since: int = 0) -> DataFrame:
    """Build a change log of versions after ``since``, with one row per version, security and date.

    ``change`` is ``added``, ``corrected`` or ``withdrawn``. Corrections list their
    ``changed_columns``, and each row includes the old and new return. No-op deliveries, which
    repeat the current values or withdraw a nonexistent row, are omitted.
    """
    active_records = {
        side: F.when(~F.col(side)["withdrawn"], F.col(side)) for side in ("old", "new")
    }
    old, new = F.col("old"), F.col("new")
    column_diffs = (
        F.when(~old[name].eqNullSafe(new[name]), name) for name in PRICES.names
    )
    changed_columns = F.when(
        old.isNotNull() & new.isNotNull(), F.concat_ws(",", *column_diffs)
    )
    change_type = (
        F.when(old.isNull() & new.isNotNull(), "added")
        .when(old.isNotNull() & new.isNull(), "withdrawn")
        .when(changed_columns != "", "corrected")
    )
    changes = table.changes(since).withColumns(
        active_records | {name: new[name] for name in PRICE_KEY}
    )
    return changes.select(
        "version",
        "permno",
        "date",
        change_type.alias("change"),
        changed_columns.alias("changed_columns"),
        old["ret"].alias("old_ret"),
        new["ret"].alias("new_ret"),
    ).dropna(subset="change")


def build_version_report(table: UpsertTable) -> DataFrame:
    """Report active and updated row counts, mean return and total market cap per version and date.

    Only the latest version is read in full, and its unchanged rows also count towards earlier
    versions. For those versions, only rows with changed keys are read. Rows are pre-aggregated by
    date and version range before being exploded to one row per version.
    """
    latest_version = table.snapshot().version
    historical = table.history(touched_only=True).filter(
        F.col("first_version") < latest_version
    )
    historical = historical.withColumn(
        "last_version", F.least("last_version", F.lit(latest_version - 1))
    )
    first_version = F.coalesce(table.untouched_since(), F.lit(latest_version))
    current = table.read().withColumns(
        {"first_version": first_version, "last_version": F.lit(latest_version)}
    )
    active_rows = historical.unionByName(current).filter("NOT withdrawn")
    by_version_range = active_rows.groupBy("date", "first_version", "last_version").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count(update_id) AS n_updated"),
        F.expr("count(ret) AS n_returns"),
        F.expr("sum(ret) AS returns"),
        F.sum(caps.plain_cap(shares=caps.shares_from_thousands())).alias("cap"),
    )
    exploded_versions = F.explode(F.sequence("first_version", "last_version"))
    by_version = by_version_range.withColumn("version", exploded_versions)
    return by_version.groupBy("version", "date").agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("sum(n_updated) AS n_updated"),
        F.expr("try_divide(sum(returns), sum(n_returns)) AS avg_return"),
        stats.total("cap").alias("total_cap"),
    )

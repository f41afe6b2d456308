"""Streaming jobs. Each applies the batch transformations to a stream and starts a query.

A micro-batch writes only its own rows, as a new layer of the stored table. It is deduplicated
against the stored files whose key range contains one of its ids. Cost therefore scales with batch
size, and no state grows with the feed. Name histories are resolved once, when a stream starts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from capweave.functions import stats
from capweave.functions.periods import period_label, period_ordinal
from capweave.indices.market import equal_weighted_index
from capweave.securities.collateral import AMOUNT_COLUMN
from capweave.securities.panel import eligible_spells, panel_columns, with_attributes
from capweave.securities.updates import open_price_table
from capweave.sources import schemas
from capweave.sources.layered import LayeredTable, UpsertTable
from capweave.sources.scratch import materialize, release
from capweave.streaming.sinks import StreamTarget

DELIVERY_COLUMNS = ("update_id", "issued_at")
HOUR_KEY = ("hour_start", "trade_direction")


def start_price_upsert(deliveries: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Upsert the latest record for each security and date, including withdrawals.

    The stored table is the only state, and micro-batches write to it without reading it.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        open_price_table(batch_df.sparkSession, target.path).append(batch_df)

    return target.start(deliveries, upsert_batch)


def start_equal_weighted_index(
    prices: DataFrame, names: DataFrame, delistings: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Incrementally update the equal-weighted market index. The state is a few sums per date."""

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        open_index_table(batch_df.sparkSession, target.path).append(batch_df)

    panel = panel_columns(
        with_attributes(prices, materialize(eligible_spells(names)), delistings)
    )
    return target.start(equal_weighted_index(panel), upsert_batch, "update")


def start_panel_append(
    deliveries: DataFrame, names: DataFrame, delistings: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Append a panel row for each non-withdrawn delivery that is not already in the table."""
    spells = materialize(eligible_spells(names))

    def append_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table = open_panel_table(batch_df.sparkSession, target.path)
        enriched_df = with_attributes(
            table.without_stored(batch_df), spells, delistings
        )
        table.append(panel_columns(enriched_df, keep=DELIVERY_COLUMNS))

    return target.start(deliveries.filter("NOT withdrawn"), append_batch)


def start_hourly_rates(trades: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain lending totals per hour and direction, to be read with ``hourly_rates``.

    A micro-batch first adds its new trades to the sums, labelling the commit with the version of the
    trade id table it was deduplicated against, and then stores their ids. If it is replayed after
    the first step, the sums already carry that label and are not updated again.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        spark = batch_df.sparkSession
        sums_table = _open_hourly_sums_table(spark, target.path)
        ids_table = LayeredTable(
            spark, f"{target.path}.trades", schemas.COUNTED_TRADES, ["trade_id"]
        )
        ids_version = ids_table.snapshot().version
        new_trades = materialize(ids_table.without_stored(batch_df))
        if sums_table.snapshot().label != ids_version:
            sums_table.append(new_trades, ids_version)
        ids_table.append(new_trades)
        release(new_trades)

    trade_measures = trades.dropna(subset="trade_direction").select(
        "trade_id",
        period_label(period_ordinal("trade_ts", "h"), "h").alias("hour_start"),
        "trade_direction",
        F.lit(1).cast("long").alias("n_trades"),
        F.col(AMOUNT_COLUMN).alias("total_amount"),
        F.expr(f"IF(rate IS NULL, NULL, {AMOUNT_COLUMN}) AS rated_amount"),
        F.expr(f"rate * {AMOUNT_COLUMN} AS rate_times_amount"),
    )
    return target.start(trade_measures, process_batch)


def open_index_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the ``start_equal_weighted_index`` table. A date's latest row has the highest ``totcnt``."""
    return UpsertTable(spark, path, schemas.EQUAL_WEIGHTED_INDEX, ["date"], ["totcnt"])


def open_panel_table(spark: SparkSession, path: str) -> LayeredTable:
    """Open the table written by ``start_panel_append``."""
    delivery_fields = [schemas.PRICE_DELIVERIES[name] for name in DELIVERY_COLUMNS]
    return LayeredTable(
        spark, path, StructType(delivery_fields + schemas.PANEL.fields), ["update_id"]
    )


def hourly_rates(spark: SparkSession, path: str) -> DataFrame:
    """Return the count, amount and weighted rate per hour and direction from the sums at ``path``."""
    rate = F.try_divide("rate_times_amount", "rated_amount").alias("weighted_rate")
    return (
        _open_hourly_sums_table(spark, path)
        .read()
        .select(*HOUR_KEY, "n_trades", "total_amount", rate)
    )


def _open_hourly_sums_table(spark: SparkSession, path: str) -> LayeredTable:
    def sum_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
        totals = (
            stats.total(name).alias(name) for name in df.columns if name not in key
        )
        return df.groupBy(*key).agg(*totals)

    return LayeredTable(spark, path, schemas.HOURLY_SUMS, HOUR_KEY, sum_by_key)

"""Jobs that replay a full source table through a streaming query and return its output table.

The output table and the checkpoint are stored in ``data_dir``. Rerunning a job with the same
directory resumes from the checkpoint and ingests any new files. Each micro-batch reads about
``batch_bytes``, which bounds the work lost on interruption; small tables are read in three batches.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from capweave.securities.updates import open_price_table
from capweave.sources.layered import layered_path
from capweave.sources.scratch import create_scratch_folder
from capweave.sources.tables import read_source, table_bytes
from capweave.streaming import queries
from capweave.streaming.feeds import (
    MAX_BATCH_BYTES,
    stream_source_table,
    choose_state_partitions,
)
from capweave.streaming.sinks import StreamTarget

MIN_BATCHES = 3


def stream_price_upsert(
    spark: SparkSession,
    source_dir: str,
    data_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Upsert streaming price updates, keeping the latest version per security and month.

    Withdrawals are kept as tombstones, so a late-arriving older version cannot restore the record.
    """
    path = layered_path(data_dir or create_scratch_folder(spark), "delivered_prices")
    stream_df, target = _open(spark, source_dir, "msf_updates", path, batch_bytes)
    queries.start_price_upsert(stream_df, target).awaitTermination()
    return open_price_table(spark, path).read()


def stream_equal_weighted_index(
    spark: SparkSession,
    source_dir: str,
    data_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Update the equal-weighted market index from streaming prices, however late they arrive.

    One row per date, using the panel's rules but without its date range filter.
    """
    path = layered_path(data_dir or create_scratch_folder(spark), "live_market_index")
    stream_df, target = _open(spark, source_dir, "msf", path, batch_bytes)
    queries.start_equal_weighted_index(
        stream_df, *_load_lookup_tables(spark, source_dir), target
    ).awaitTermination()
    return queries.open_index_table(spark, path).read()


def stream_panel_enrichment(
    spark: SparkSession,
    source_dir: str,
    data_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Enrich streaming price updates into panel rows and append each exactly once.

    One row per ``update_id`` that is eligible and not withdrawn. All versions of a month are kept.
    """
    path = layered_path(data_dir or create_scratch_folder(spark), "delivered_panel")
    stream_df, target = _open(spark, source_dir, "msf_updates", path, batch_bytes)
    queries.start_panel_append(
        stream_df, *_load_lookup_tables(spark, source_dir), target
    ).awaitTermination()
    return queries.open_panel_table(spark, path).read()


def stream_hourly_weighted_rate(
    spark: SparkSession,
    source_dir: str,
    data_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Update hourly counts, amounts and weighted rates, handling late and duplicate trades.

    One row per hour and trade direction.
    """
    path = layered_path(data_dir or create_scratch_folder(spark), "hourly_rates")
    stream_df, target = _open(spark, source_dir, "repo_trades", path, batch_bytes)
    queries.start_hourly_rates(stream_df, target).awaitTermination()
    return queries.hourly_rates(spark, path)


def _open(
    spark: SparkSession, source_dir: str, table: str, path: str, batch_bytes: int
) -> tuple[DataFrame, StreamTarget]:
    size_bytes = table_bytes(spark, source_dir, table)
    batch_bytes = min(batch_bytes, math.ceil(size_bytes / MIN_BATCHES) or batch_bytes)
    num_partitions = choose_state_partitions(spark, source_dir, table)
    target = StreamTarget(path, f"{path}.checkpoint", partitions=num_partitions)
    return (
        stream_source_table(spark, source_dir, table, f"{path}.landing", batch_bytes),
        target,
    )


def _load_lookup_tables(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_source(spark, source_dir, "msenames"), read_source(
        spark, source_dir, "msedelist"
    )

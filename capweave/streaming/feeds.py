"""Streaming readers for feeds: folders that receive Parquet files with a source table's schema."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capweave.operators.tuning import SHUFFLE_PARTITIONS
from capweave.sources import files
from capweave.sources.schemas import SOURCES
from capweave.sources.tables import locate_table, read_source, table_bytes

MAX_BATCH_BYTES = 16 * 2**30
MIN_ROWS_PER_FILE = 25_000
BYTES_PER_PARTITION = 64 * 2**20


def read_feed(
    spark: SparkSession, folder: str, name: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream the files in a folder, with the declared schema of the source table ``name``.

    Each micro-batch reads as many files as fit in ``batch_bytes``, and always at least one.
    """
    # By default Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
    return reader.schema(SOURCES[name]).parquet(folder)


def stream_source_table(
    spark: SparkSession, source_dir: str, name: str, staging_dir: str, batch_bytes: int
) -> DataFrame:
    """Stream a source table's current files or, on resume, those added since the last run.

    Files are read in place, except that those larger than a micro-batch are first split into chunks
    under ``staging_dir``. Both locations are always monitored. The first run persists the size
    threshold for splitting, so no file is read from both. Resuming fails if the table has been
    replaced by another version, because its rows would be counted twice.
    """
    path = locate_table(spark, source_dir, name)
    metadata_path = f"{staging_dir}.json"
    version = path.rpartition("/")[2]
    files.create_note(
        spark, metadata_path, {"largest_whole_file": batch_bytes, "version": version}
    )
    initial_metadata = files.read_metadata(spark, metadata_path)
    if initial_metadata["version"] != version:
        raise RuntimeError(
            f"{name} was replaced since the stream began; use a new data folder"
        )
    is_oversized = F.col("_metadata.file_size") > initial_metadata["largest_whole_file"]

    # The file source requires a folder or a glob, so pass a single file as a glob pattern.
    pattern = path if files.is_folder(spark, path) else f"{path[:-1]}[{path[-1]}]"
    files.create_folder(spark, staging_dir)
    if chunk_rows := _rows_per_chunk(
        read_source(spark, source_dir, name), is_oversized, batch_bytes
    ):
        writer = (
            read_feed(spark, pattern, name)
            .filter(is_oversized)
            .writeStream.format("parquet")
        )
        writer = writer.options(
            checkpointLocation=f"{staging_dir}.log", maxRecordsPerFile=chunk_rows
        )
        writer.trigger(availableNow=True).start(staging_dir).awaitTermination()
    unsplit_df = read_feed(spark, pattern, name, batch_bytes).filter(~is_oversized)
    return unsplit_df.unionByName(read_feed(spark, staging_dir, name, batch_bytes))


def choose_state_partitions(spark: SparkSession, source_dir: str, name: str) -> int:
    """Choose a partition count from core count and table size, capped at the shuffle partitions."""
    partitions_by_size = table_bytes(spark, source_dir, name) // BYTES_PER_PARTITION
    return min(
        max(spark.sparkContext.defaultParallelism, partitions_by_size),
        SHUFFLE_PARTITIONS.of(spark),
    )


def _rows_per_chunk(df: DataFrame, is_oversized: Column, batch_bytes: int) -> int:
    """Return the rows per chunk, targeting one chunk per core per batch; 0 if no file is oversized."""
    counts_df = (
        df.filter(is_oversized)
        .groupBy("_metadata.file_path", "_metadata.file_size")
        .count()
    )
    rows_per_byte = counts_df.agg(F.expr("min(count / file_size)")).first()[0] or 0
    rows_per_batch = math.ceil(rows_per_byte * batch_bytes)
    rows_per_core = math.ceil(
        rows_per_batch / df.sparkSession.sparkContext.defaultParallelism
    )
    return min(rows_per_batch, max(rows_per_core, MIN_ROWS_PER_FILE))

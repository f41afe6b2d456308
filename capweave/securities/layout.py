"""Bucket the source tables by security once, so that downstream jobs avoid shuffling prices.

Nearly every job joins prices to names, delistings or intervals by security, and computes lags per
security. When the tables share the same bucketing, these steps need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from capweave.sources.bucketed import Buckets, choose_bucket_count
from capweave.sources.tables import (
    find_table,
    read_source,
    store_table,
    table_bytes,
    table_names,
)

# Tables that are joined by security, mapped to their sort columns within each security.
SORT_COLUMNS_BY_TABLE = {
    "msf": ["date"],
    "msenames": ["namedt"],
    "msedelist": [],
    "membership": [],
    "float_factors": [],
}


def bucket_sources(
    spark: SparkSession,
    source_dir: str,
    data_dir: str | None = None,
    buckets: int | None = None,
) -> list[str]:
    """Write the available security tables with the same bucketing, and return the names written.

    Tables are written as new versions in ``data_dir``, or else in ``source_dir`` without modifying
    the delivered files. In the latter case, tables that already match the bucket spec are skipped,
    so an interrupted run can resume. ``buckets`` defaults to the price table's current bucket
    count, or to a count based on its size if it is not bucketed.
    """
    if buckets is None:
        current_spec = find_table(spark, source_dir, "msf").buckets
        estimated_buckets = choose_bucket_count(
            spark, table_bytes(spark, source_dir, "msf")
        )
        buckets = current_spec.number if current_spec else estimated_buckets
    available_tables = table_names(spark, source_dir)
    written_tables = []
    for name, sort_columns in SORT_COLUMNS_BY_TABLE.items():
        bucket_spec = Buckets("permno", buckets, sort_columns)
        if name not in available_tables:
            continue
        if data_dir or find_table(spark, source_dir, name).buckets != bucket_spec:
            df = read_source(spark, source_dir, name)
            store_table(df, data_dir or source_dir, name, buckets=bucket_spec)
            written_tables.append(name)
    return written_tables

"""Read and write Parquet tables in a folder.

An externally delivered table is the file or folder ``<name>.parquet`` and is read-only. Tables
written by this module have numbered versions under ``<name>.versions``, each a plain Parquet folder.
A new version becomes visible to readers only once committed, and earlier versions are immutable.
A version may be bucketed, in which case all readers in this module use its bucketing.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from capweave.functions.dates import DateLike, as_date, in_date_range
from capweave.sources import files
from capweave.sources.bucketed import Buckets, schema_to_ddl
from capweave.sources.commits import CommitLog, CommitMetadata
from capweave.sources.schemas import SOURCES, require_columns
from capweave.sources.scratch import create_scratch_folder

DECADE_COLUMN = "decade"
DELIVERED, STORED = ".parquet", ".versions"


class AmbiguousTableError(RuntimeError):
    """Raised when a table was redelivered after a version of it had been stored."""


class TableLocation(NamedTuple):
    """A table's path and optional bucketing spec."""

    path: str
    buckets: Buckets | None = None

    def open(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the table with ``schema``, using bucketing only if it includes all bucket columns."""
        if self._bucketed(schema):
            return self.buckets.open(spark, self.path, schema_to_ddl(schema))
        return spark.read.schema(schema).parquet(self.path)

    def declare(self, spark: SparkSession, table_name: str, schema: StructType) -> None:
        """Register the files in the catalog as an external table."""
        if self._bucketed(schema):
            self.buckets.declare(spark, table_name, self.path, schema_to_ddl(schema))
        else:
            spark.catalog.createTable(
                table_name, files.qualify_path(spark, self.path), "parquet", schema
            )

    def _bucketed(self, schema: StructType) -> bool:
        return self.buckets is not None and self.buckets.fits(schema)


def table_path(folder: str, name: str) -> str:
    """Return the path of a delivered table within a folder."""
    return f"{str(folder).rstrip('/')}/{name}{DELIVERED}"


def table_versions(spark: SparkSession, folder: str, name: str) -> CommitLog:
    """Return the commit log of a table's stored versions, numbered from 0."""
    return CommitLog(spark, f"{str(folder).rstrip('/')}/{name}{STORED}")


def find_table(
    spark: SparkSession, folder: str, name: str, version: int | None = None
) -> TableLocation:
    """Locate a stored version (the latest by default), falling back to the delivered table.

    Raises ``AmbiguousTableError`` if no version is given and the delivery's files, size or
    modification time have changed since the write of the latest version started.
    """
    versions = table_versions(spark, folder, name)
    delivery_path = table_path(folder, name)
    commit = versions.latest() if version is None else versions[version]
    if commit is None:
        return TableLocation(delivery_path)
    if version is None and files.fingerprint(spark, delivery_path) not in (
        None,
        commit["delivery"],
    ):
        raise AmbiguousTableError(
            f"{delivery_path} is newer than the stored table; import or move it"
        )
    return TableLocation(versions.folder(commit["folder"]), _parse_buckets(commit))


def locate_table(
    spark: SparkSession, folder: str, name: str, version: int | None = None
) -> str:
    """Return the path resolved by ``find_table``, which any Parquet reader can open."""
    return find_table(spark, folder, name, version).path


def table_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the delivered and committed tables in a folder."""
    entries = [
        os.path.splitext(entry) for entry in files.list_folder(spark, str(folder))
    ]
    versioned = (name for name, suffix in entries if suffix == STORED)
    committed = (
        name for name in versioned if len(table_versions(spark, folder, name)) > 0
    )
    return sorted(
        {*committed, *(name for name, suffix in entries if suffix == DELIVERED)}
    )


def table_bytes(spark: SparkSession, folder: str, name: str) -> int:
    """Return a table's storage size in bytes, or 0 if it does not exist."""
    fingerprint = files.fingerprint(spark, locate_table(spark, folder, name))
    return fingerprint["bytes"] if fingerprint else 0


def load_table(
    spark: SparkSession, folder: str, name: str, schema: StructType
) -> DataFrame:
    """Read a table with an explicit schema, raising if a column is missing.

    Without this check Spark would fill a missing column with nulls. One Parquet footer is usually
    enough; only if it lacks a column are the files listed again, to discover partition columns.
    """
    location = find_table(spark, folder, name)
    path = location.path
    df = location.open(spark, schema)
    if (
        files.read_parquet_columns(spark, path).issuperset(schema.names)
        or not df.inputFiles()
    ):
        return df
    require_columns(spark.read.parquet(path), schema.names, name)
    return df.select(*schema.names)


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one of the vendor tables listed in ``schemas.SOURCES``."""
    if name not in SOURCES:
        raise ValueError(f"unknown source {name!r}; choose from {', '.join(SOURCES)}")
    return load_table(spark, source_dir, name, SOURCES[name])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, using the declared schema for vendor tables and inferring it otherwise."""
    if name in SOURCES:
        return read_source(spark, folder, name)
    location = find_table(spark, folder, name)
    inferred_df = spark.read.parquet(location.path)
    return location.open(spark, inferred_df.schema) if location.buckets else inferred_df


def store_table(
    df: DataFrame,
    folder: str | None,
    name: str,
    partition_by: Sequence[str] = (),
    buckets: Buckets | None = None,
) -> DataFrame:
    """Write a new table version, optionally partitioned or bucketed, and return the stored rows.

    ``df`` may be derived from the same table. If the write fails, readers still see the previous
    version. Without a folder the table goes to scratch storage for the lifetime of the application.
    Without a layout it inherits the latest version's bucketing, provided ``df`` has those columns.
    """
    if partition_by and buckets:
        raise ValueError("a table has either partitions or buckets")
    spark = df.sparkSession
    folder = folder or create_scratch_folder(spark)
    versions = table_versions(spark, folder, name)
    if not (partition_by or buckets) and (
        previous_buckets := _parse_buckets(versions.latest())
    ):
        buckets = previous_buckets if previous_buckets.fits(df.schema) else None
    fingerprint = files.fingerprint(spark, table_path(folder, name))
    with versions.draft() as draft:
        if buckets:
            buckets.write(df, versions.folder(draft))
        else:
            df.write.partitionBy(*partition_by).parquet(versions.folder(draft))
    versions.commit(
        lambda _: {"folder": draft, "buckets": buckets, "delivery": fingerprint}
    )
    return TableLocation(versions.folder(draft), buckets).open(spark, df.schema)


def store_by_decade(df: DataFrame, folder: str | None, name: str) -> DataFrame:
    """Write a table with ``store_table``, partitioned by the decade of ``date``, without a shuffle."""
    with_decade_df = df.withColumn(
        DECADE_COLUMN, F.expr("year(date) - year(date) % 10")
    )
    return store_table(with_decade_df, folder, name, [DECADE_COLUMN]).drop(
        DECADE_COLUMN
    )


def restore_table(spark: SparkSession, folder: str, name: str, version: int) -> None:
    """Restore an earlier version as a new commit, without copying its data."""
    versions = table_versions(spark, folder, name)
    commit = versions[version]
    if not files.exists(spark, versions.folder(commit["folder"])):
        raise FileNotFoundError(f"version {version} of {name} has been removed")
    fingerprint = files.fingerprint(spark, table_path(folder, name))
    versions.commit(lambda _: commit | {"delivery": fingerprint})


def obsolete_folders(
    spark: SparkSession, folder: str, name: str, keep: int = 1
) -> list[str]:
    """List folders unused by the latest ``keep`` versions, for the owner to delete between writes."""
    versions = table_versions(spark, folder, name)
    return versions.folders_besides(commit["folder"] for commit in versions.last(keep))


def load_date_range(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType,
    start: DateLike,
    end: DateLike | None,
) -> DataFrame:
    """Read the rows in a date range, pruning partitions if the table is partitioned by decade."""
    df = load_table(spark, folder, name, schema).filter(
        in_date_range("date", start, end)
    )
    if DECADE_COLUMN not in df.columns:
        return df
    last_year = as_date(end).year if end else dt.MAXYEAR
    return df.filter(
        F.col(DECADE_COLUMN).between(as_date(start).year - 9, last_year)
    ).drop(DECADE_COLUMN)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as an empty relation."""
    columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema.fields
    )
    return spark.range(1).select(*columns).limit(0)


def literal_table(spark: SparkSession, **columns: Sequence[Any]) -> DataFrame:
    """Create a small DataFrame from column values, inlined in the plan as a local relation."""
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def _parse_buckets(commit: CommitMetadata | None) -> Buckets | None:
    return Buckets(*commit["buckets"]) if commit and commit["buckets"] else None

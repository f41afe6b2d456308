"""Tables bucketed by a key, so that joins, windows and aggregations on it avoid a shuffle."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from capweave.functions.columns import quoted, sql_text
from capweave.sources import files
from capweave.sources.commits import CommitLog

BUCKET_BYTES = 256 << 20
# The largest power of two within Spark's default bucket limit.
MAX_BUCKETS = 1 << 16


class Buckets(NamedTuple):
    """A bucket spec: ``number`` files hashed on ``by``, each sorted by ``by`` and then ``order``.

    All rows for a key go to one task, so rows per key should be bounded (e.g. one per date for a
    security). Spark tracks bucketing only in its catalog, so a table is registered temporarily
    while it is written or opened. The spec is stored in metadata files, so no metastore is needed.
    """

    by: str
    number: int
    order: Sequence[str] = ()

    @property
    def sort(self) -> list[str]:
        """The sort columns within each bucket file."""
        return [self.by, *self.order]

    def fits(self, schema: StructType) -> bool:
        """Return True if the schema contains the bucket column and all sort columns."""
        return set(self.sort) <= set(schema.names)

    def write(self, df: DataFrame, path: str) -> None:
        """Write bucketed files to a new folder that any Parquet reader can also open."""
        # Repartitioning and bucketing use the same hash, so each task writes a single file.
        writer = df.repartition(self.number, self.by).write.bucketBy(
            self.number, self.by
        )
        with _temporary_table_name(df.sparkSession) as table_name:
            location = files.qualify_path(df.sparkSession, path)
            writer.sortBy(*self.sort).saveAsTable(table_name, "parquet", path=location)

    def open(self, spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
        """Read a bucketed folder using the given DDL schema."""
        with _temporary_table_name(spark) as table_name:
            self.declare(spark, table_name, path, schema_ddl)
            return spark.table(table_name)

    def declare(
        self, spark: SparkSession, table_name: str, path: str, schema_ddl: str
    ) -> None:
        """Register a bucketed folder in the catalog as an external table."""
        spark.sql(f"""
            CREATE TABLE {table_name} ({schema_ddl}) USING parquet
            CLUSTERED BY ({quoted(self.by)}) SORTED BY ({", ".join(map(quoted, self.sort))})
            INTO {self.number} BUCKETS LOCATION {sql_text(files.qualify_path(spark, path))}
        """)


class BucketedStore:
    """A set of co-bucketed tables that are replaced atomically as one version."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.log = CommitLog(spark, path)

    def exists(self) -> bool:
        """Return True if at least one version has been committed."""
        return len(self.log) > 0

    def replace(
        self,
        tables: Mapping[str, DataFrame],
        bucket_column: str,
        sort_columns: Mapping[str, Sequence[str]],
        buckets: int,
    ) -> None:
        """Commit the tables as a new version. If any write fails, readers keep the previous one."""
        table_metadata = {}
        with self.log.draft() as staging_folder:
            for name, df in tables.items():
                bucket_spec = Buckets(
                    bucket_column, buckets, sort_columns.get(name, ())
                )
                bucket_spec.write(df, self.log.folder(f"{staging_folder}/{name}"))
                table_metadata[name] = {
                    "columns": schema_to_ddl(df.schema),
                    "sort": bucket_spec.sort,
                }
        metadata = {
            "folder": staging_folder,
            "by": bucket_column,
            "buckets": buckets,
            "tables": table_metadata,
        }
        self.log.commit(lambda _: metadata)

    def read(self, version: int | None = None) -> dict[str, DataFrame]:
        """Return all tables in a version, keyed by name. Defaults to the latest version."""
        metadata = self.log.latest() if version is None else self.log[version]
        if metadata is None:
            raise LookupError(f"nothing has been stored at {self.log.path}")
        tables = {}
        for name, table_metadata in metadata["tables"].items():
            bucket_spec = Buckets(
                metadata["by"], metadata["buckets"], table_metadata["sort"][1:]
            )
            path = self.log.folder(f"{metadata['folder']}/{name}")
            tables[name] = bucket_spec.open(self.spark, path, table_metadata["columns"])
        return tables

    def obsolete_folders(self, keep: int = 1) -> list[str]:
        """List folders unused by the latest ``keep`` versions. Delete them only between writes."""
        return self.log.folders_besides(
            metadata["folder"] for metadata in self.log.last(keep)
        )


def schema_to_ddl(schema: StructType) -> str:
    """Convert a schema to a DDL column list with all columns nullable."""
    return schema.toNullable().toDDL()


def choose_bucket_count(spark: SparkSession, table_bytes: int) -> int:
    """Choose a bucket count based on the default parallelism and the table size.

    The count is a power of two, so Spark can join two stores with different counts by coalescing
    the buckets of the one that has more.
    """
    min_buckets = max(
        spark.sparkContext.defaultParallelism, table_bytes // BUCKET_BYTES
    )
    return min(1 << (min_buckets - 1).bit_length(), MAX_BUCKETS)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop the table on exit, keeping its files."""
    table_name = f"capweave_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")

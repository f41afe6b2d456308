"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives any executor and is read back column by column. As one side of a join it
tells Spark its true size, so it is broadcast when small. Otherwise it gets a shuffle of its own,
without which Spark cannot split a skewed key on the other side.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from capweave.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
LOCAL_SCRATCH_ENV_VAR = "CAPWEAVE_LOCAL_SCRATCH"

_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SCOPE: ContextVar[list[DataFrame] | None] = ContextVar("scratch_scope", default=None)


def scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to the warehouse if all executors can access it.

    In local mode, the ``CAPWEAVE_LOCAL_SCRATCH`` environment variable takes precedence over the
    warehouse.
    """
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if spark.sparkContext.master.partition("[")[0] == "local":
        return os.environ.get(LOCAL_SCRATCH_ENV_VAR, warehouse)
    if warehouse.startswith("file:"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return warehouse


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty temporary folder that exists for the lifetime of the application."""
    folder = f"{scratch_root(spark).rstrip('/')}/capweave-{uuid.uuid4().hex}"
    files.create_temporary_folder(spark, folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage."""
    spark = df.sparkSession
    folder = create_scratch_folder(spark)
    df.write.parquet(f"{folder}/rows")
    table = spark.read.schema(df.schema).parquet(f"{folder}/rows")
    _FOLDERS[table] = folder
    _add_to_scope(table)
    return table


def release(*tables: DataFrame) -> None:
    """Delete the files of tables returned by ``materialize``. Other DataFrames are ignored."""
    for table in tables:
        if folder := _FOLDERS.pop(table, None):
            files.remove_temporary_folder(table.sparkSession, folder)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Release all tables materialized in the block on exit, even if it raises.

    Yields a function that retains a table, transferring ownership to the enclosing scope, if any.
    """
    scoped_tables: list[DataFrame] = []
    retained_tables: list[DataFrame] = []

    def retain(table: DataFrame) -> DataFrame:
        scoped_tables.remove(table)
        retained_tables.append(table)
        return table

    token = _SCOPE.set(scoped_tables)
    try:
        yield retain
    finally:
        _SCOPE.reset(token)
        _add_to_scope(*retained_tables)
        release(*scoped_tables)


def _add_to_scope(*tables: DataFrame) -> None:
    if (scoped_tables := _SCOPE.get()) is not None:
        scoped_tables.extend(tables)

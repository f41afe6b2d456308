"""Tests for schema validation, table storage and scratch space."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from capweave.sources import files, scratch
from capweave.sources.schemas import MissingColumnsError
from capweave.sources.tables import read_source, store_table, table_path
from tests.support import assert_rows_equal, table


def test_error_lists_missing_columns(spark, tmp_path):
    store_table(
        table(spark, "permno bigint, dlstdt date, dlret double", []),
        tmp_path,
        "msedelist",
    )
    with pytest.raises(MissingColumnsError, match="msedelist lacks .*: dlstcd, dlretx"):
        read_source(spark, tmp_path, "msedelist")


def test_extra_reordered_and_partition_columns_are_accepted(spark, tmp_path):
    df = table(spark, "note string, iwf double, permno bigint", [("x", 0.5, 7)])
    df.write.partitionBy("permno").parquet(table_path(tmp_path, "float_factors"))
    assert_rows_equal(read_source(spark, tmp_path, "float_factors"), [(7, 0.5)])


def test_temporary_files_from_incomplete_write_are_ignored(spark, tmp_path):
    # Simulate a partial Parquet file left by a task that failed mid-write.
    (tmp_path / "_temporary").mkdir()
    (tmp_path / "_temporary" / "part-0.parquet").write_bytes(b"PAR1")
    assert files.read_parquet_columns(spark, str(tmp_path)) == set()
    spark.range(1).write.parquet(str(tmp_path / "year=2020"))
    assert files.read_parquet_columns(spark, str(tmp_path)) == {"id"}


def test_store_table_overwrites_existing_table(spark, tmp_path):
    store_table(spark.range(5), tmp_path / "new" / "folder", "numbers")
    assert_rows_equal(
        store_table(spark.range(1), tmp_path / "new" / "folder", "numbers"), [(0,)]
    )


def test_materialize_writes_under_scratch_root(spark):
    scratch_dir = scratch.scratch_root(spark).removeprefix("file:")
    assert all(
        scratch_dir in path for path in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_shared_scratch_directory(monkeypatch):
    monkeypatch.setenv(scratch.LOCAL_SCRATCH_ENV_VAR, "/own/disk")
    local_context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    assert (
        scratch.scratch_root(SimpleNamespace(conf={}, sparkContext=local_context))
        == "/own/disk"
    )
    yarn_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    local_warehouse = {"spark.sql.warehouse.dir": "file:/home/user/spark-warehouse"}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_root(
            SimpleNamespace(conf=local_warehouse, sparkContext=yarn_context)
        )


def test_scratch_root_falls_back_to_shared_warehouse():
    yarn_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "hdfs:/w"}, sparkContext=yarn_context
    )
    assert scratch.scratch_root(session) == "hdfs:/w"


def test_only_materialized_tables_are_released(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "own"))
    external_df = spark.read.parquet(str(tmp_path / "own"))
    materialized_df = scratch.materialize(spark.range(3))
    scratch_files = materialized_df.inputFiles()
    scratch.release(external_df, materialized_df.select("id"))
    assert external_df.count() == materialized_df.count() == 3
    scratch.release(materialized_df, materialized_df)
    assert not any(files.exists(spark, path) for path in scratch_files)


def test_scratch_scope_releases_tables_unless_retained(spark):
    with scratch.scratch_scope():
        with scratch.scratch_scope() as retain:
            intermediate = scratch.materialize(spark.range(3))
            result = retain(scratch.materialize(intermediate.filter("id > 0")))
        assert (
            not files.exists(spark, intermediate.inputFiles()[0])
            and result.count() == 2
        )
    assert not files.exists(spark, result.inputFiles()[0])

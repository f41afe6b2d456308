"""Tests that overwriting a table does not affect earlier versions or their readers."""

from __future__ import annotations

import os
import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrameWriter

from capweave import cli
from capweave.sources import files, tables
from capweave.sources.commits import CommitLog
from capweave.sources.tables import (
    locate_table,
    read_table,
    store_by_decade,
    store_table,
)
from tests.support import SimulatedCrash, assert_rows_equal, stop_at_call


def test_concurrent_commits_get_unique_versions(spark, tmp_path):
    def commit_increment(_):
        log = CommitLog(spark, str(tmp_path))
        return log.commit(lambda previous: {"n": previous["n"] + 1 if previous else 0})

    with ThreadPoolExecutor(4) as pool:
        assert sorted(pool.map(commit_increment, range(11))) == list(range(11))
    assert list(CommitLog(spark, str(tmp_path))) == [{"n": n} for n in range(11)]


def test_conflicting_commit_retries_from_latest_entry(spark, tmp_path):
    def update_with_conflict(previous):
        if previous is None:
            assert files.create_note(
                spark, f"{tmp_path}/log/{0:010}.json", {"by": "other"}
            )
        return {"after": previous}

    log = CommitLog(spark, str(tmp_path))
    assert log.commit(update_with_conflict) == 1
    assert log.latest() == {"after": {"by": "other"}}


def test_discard_ignores_committed_and_other_writers_drafts(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    with log.draft() as draft:
        Path(log.folder(draft)).mkdir(parents=True)
    CommitLog(spark, str(tmp_path)).discard(draft)
    log.commit(lambda _: {"folder": draft})
    log.discard(draft)
    assert Path(log.folder(draft)).is_dir()


@pytest.mark.parametrize("store", [store_table, store_by_decade])
def test_failed_write_keeps_previous_version_and_leaves_no_orphans(
    spark, tmp_path, store
):
    df = spark.range(0, 4, 1, 2).selectExpr(
        "id", "make_date(1990 + 10 * id, 1, 1) AS date"
    )
    store(df, tmp_path, "t")
    with pytest.raises(SparkRuntimeException):
        store(
            df.selectExpr("IF(id < 3, -id, raise_error('bad')) AS id", "date"),
            tmp_path,
            "t",
        )
    assert_rows_equal(read_table(spark, tmp_path, "t").select("id", "date"), df)
    assert tables.obsolete_folders(spark, tmp_path, "t") == []


def test_uncommitted_version_is_not_visible(spark, tmp_path):
    with stop_at_call(files, "write_note", after=True), pytest.raises(SimulatedCrash):
        store_table(spark.range(3), tmp_path, "t")
    assert tables.table_names(spark, tmp_path) == []
    store_table(spark.range(1), tmp_path, "t")
    assert tables.table_names(spark, tmp_path) == ["t"]
    assert_rows_equal(read_table(spark, tmp_path, "t"), [(0,)])
    assert len(tables.obsolete_folders(spark, tmp_path, "t")) == 1


def test_table_supports_self_overwrite_restore_and_relocation(
    spark, tmp_path, monkeypatch, capsys
):
    data_dir = str(tmp_path / "data")
    original_df = store_table(spark.range(2), data_dir, "t")
    store_table(original_df.selectExpr("id + 10 AS id"), data_dir, "t")
    assert_rows_equal(original_df, [(0,), (1,)])
    assert_rows_equal(read_table(spark, data_dir, "t"), [(10,), (11,)])

    monkeypatch.setattr(cli, "create_session", lambda master: spark)
    cli.main(["versions", "t", "--source", data_dir, "--restore", "0"])
    output_lines = capsys.readouterr().out.splitlines()
    assert output_lines[3:] == [
        f"obsolete\t{locate_table(spark, data_dir, 't', version=1)}"
    ]
    assert_rows_equal(
        read_table(spark, shutil.copytree(data_dir, tmp_path / "copy"), "t"),
        [(0,), (1,)],
    )


def test_stored_version_does_not_shadow_newer_source_file(spark, tmp_path):
    store_table(spark.range(1), tmp_path, "t")
    spark.range(2).write.parquet(tables.table_path(tmp_path, "t"))
    with pytest.raises(tables.AmbiguousTableError, match="t.parquet"):
        read_table(spark, tmp_path, "t")
    store_table(spark.read.parquet(tables.table_path(tmp_path, "t")), tmp_path, "t")
    assert read_table(spark, tmp_path, "t").count() == 2


def test_detects_modified_source_file_of_same_size(spark, tmp_path):
    path = Path(tables.table_path(tmp_path, "t"))
    pq.write_table(pa.table({"id": [1]}), path)
    os.utime(path, (0, 0))
    size = path.stat().st_size
    store_table(read_table(spark, tmp_path, "t"), tmp_path, "t")
    pq.write_table(pa.table({"id": [2]}), path)
    assert path.stat().st_size == size
    with pytest.raises(tables.AmbiguousTableError):
        read_table(spark, tmp_path, "t")
    tables.restore_table(spark, tmp_path, "t", 0)
    assert_rows_equal(read_table(spark, tmp_path, "t"), [(1,)])


def test_detects_source_file_added_during_write(spark, tmp_path):
    original_write = DataFrameWriter.parquet

    def write_and_add_source_file(writer, path):
        original_write(writer, path)
        pq.write_table(pa.table({"id": [7]}), tables.table_path(tmp_path, "t"))

    with mock.patch.object(DataFrameWriter, "parquet", write_and_add_source_file):
        store_table(spark.range(1), tmp_path, "t")
    with pytest.raises(tables.AmbiguousTableError):
        read_table(spark, tmp_path, "t")

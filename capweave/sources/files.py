"""Helpers for metadata files and folders on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def _java_class(spark: SparkSession, name: str) -> Any:
    return getattr(spark._jvm, name)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify a path, since Spark's catalog resolves relative paths under its warehouse."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return True if a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return True if the path is an existing folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isDirectory()
    )


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, excluding hidden ones."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith((".", "_")))


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder. Use only for one the caller created under a random name in this run."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def create_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a new folder that is deleted when the application exits."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder early, but only if ``create_temporary_folder`` created it in this run."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.cancelDeleteOnExit(hadoop_path):
        file_system.delete(hadoop_path, True)


def fingerprint(spark: SparkSession, path: str) -> dict[str, int | None] | None:
    """Return a path's file count, size and modification time, or None if it does not exist.

    Object stores have no folder timestamps, so that of Spark's ``_SUCCESS`` marker is used.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    summary = file_system.getContentSummary(hadoop_path)
    if file_system.getFileStatus(hadoop_path).isDirectory():
        _, hadoop_path = _resolve_hadoop_path(spark, f"{path}/_SUCCESS")
    has_mtime = file_system.exists(hadoop_path)
    return {
        "files": summary.getFileCount(),
        "bytes": summary.getLength(),
        "written": (
            file_system.getFileStatus(hadoop_path).getModificationTime()
            if has_mtime
            else None
        ),
    }


def read_parquet_columns(spark: SparkSession, path: str) -> set[str]:
    """Return the non-nested column names from one Parquet footer; empty if there are no files."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    status = _find_data_file(file_system, hadoop_path)
    if status is None:
        return set()
    input_file_cls = _java_class(
        spark, "org.apache.parquet.hadoop.util.HadoopInputFile"
    )
    reader_cls = _java_class(spark, "org.apache.parquet.hadoop.ParquetFileReader")
    with closing(
        reader_cls.open(input_file_cls.fromStatus(status, file_system.getConf()))
    ) as reader:
        columns = reader.getFileMetaData().getSchema().getColumns().toString()
    return set(re.findall(r"\[(\w+)\]", columns))


def _find_data_file(file_system: Any, hadoop_path: Any) -> Any:
    """Return one Parquet file's status, or None. Skips hidden files left by incomplete writes."""
    if not file_system.exists(hadoop_path):
        return None
    root = file_system.makeQualified(hadoop_path).toString()
    listing = file_system.listFiles(hadoop_path, True)
    while listing.hasNext():
        status = listing.next()
        path = status.getPath().toString()
        if path.endswith(".parquet") and not re.search(
            r"/[._]", path.removeprefix(root)
        ):
            return status
    return None


def write_note(spark: SparkSession, path: str, note: dict[str, Any]) -> None:
    """Write a small JSON metadata file, overwriting any existing one."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(note, indent=2).encode())
    finally:
        stream.close()


def create_note(spark: SparkSession, path: str, note: dict[str, Any]) -> bool:
    """Atomically create a small JSON metadata file. Return False if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    write_note(spark, temp_path, note)
    temp_hadoop_path = _resolve_hadoop_path(spark, temp_path)[1]
    if not file_system.exists(hadoop_path) and file_system.rename(
        temp_hadoop_path, hadoop_path
    ):
        return True
    file_system.delete(temp_hadoop_path, False)
    if not file_system.exists(hadoop_path):
        raise OSError(f"could not create {path}")
    return False


def read_metadata(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a small JSON metadata file. Return None if it is missing or partially written."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()

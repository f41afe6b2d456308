"""Build steps for the three extracts and the headline index, each rerun only when needed.

After a table is written, a sidecar metadata file (its receipt) records the run number, the
settings, and fingerprints of the inputs and the table itself. A table is up to date only if its
settings and fingerprints still match, so missing, partial, corrupt or stale tables are rebuilt.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capweave.functions.dates import DateLike, as_date
from capweave.indices.approximations import compute_both_methods
from capweave.operators.joins import union_by_name
from capweave.plans.extracts import jobs as extracts
from capweave.plans.inputs import EXTRACT_END, EXTRACT_START, INDEX_START
from capweave.sources import files, schemas
from capweave.sources.tables import (
    load_date_range,
    load_table,
    locate_table,
    store_table,
)

logger = logging.getLogger(__name__)

PANEL = "security_panel"
BENCHMARK = "benchmark_extract"
MEMBERSHIP = "membership_extract"
INDEX = "index_approximations"
DATE_COLUMNS = {
    PANEL: "date",
    BENCHMARK: "caldt",
    MEMBERSHIP: "mbrstartdt",
    INDEX: "date",
}


@dataclass(frozen=True)
class _Step:
    table: str
    input_dir: str
    inputs: Sequence[str]
    settings: dict[str, str]
    write: Callable[[], DataFrame]


def build_index_from_extracts(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = INDEX_START,
    end: DateLike | None = None,
) -> DataFrame:
    """Rebuild the headline index from the stored extracts using both methods, and store it."""
    index_df = compute_both_methods(
        load_date_range(spark, data_dir, PANEL, schemas.PANEL, start, end),
        load_table(spark, data_dir, MEMBERSHIP, schemas.MEMBERSHIP),
        load_table(spark, data_dir, BENCHMARK, schemas.BENCHMARK),
    )
    return store_table(index_df, data_dir, INDEX)


def run_build(
    spark: SparkSession,
    source_dir: str,
    data_dir: str,
    start: DateLike = EXTRACT_START,
    end: DateLike = EXTRACT_END,
    index_start: DateLike = INDEX_START,
    stop_after: str | None = None,
) -> list[str]:
    """Bring the tables in ``data_dir`` up to date and return the names of those written.

    Missing directories are created. ``stop_after`` names the last table to process in this run.
    """
    if stop_after is not None and stop_after not in DATE_COLUMNS:
        raise ValueError(
            f"unknown table {stop_after!r}; choose from {', '.join(DATE_COLUMNS)}"
        )
    run_id = 1 + max(
        _read_receipt(spark, data_dir, table).get("run", 0) for table in DATE_COLUMNS
    )
    written_tables = []
    for step in _define_steps(spark, source_dir, data_dir, start, end, index_start):
        build_spec = {
            "settings": step.settings,
            "inputs": [
                _fingerprint_table(spark, step.input_dir, name) for name in step.inputs
            ],
        }
        receipt = _read_receipt(spark, data_dir, step.table)
        fingerprint = _fingerprint_table(spark, data_dir, step.table)
        if receipt.get("recipe") == build_spec and receipt["table"] == fingerprint:
            logger.info("%s is finished since run %d", step.table, receipt["run"])
        else:
            logger.info("building %s in run %d", step.table, run_id)
            step.write()
            fingerprint = _fingerprint_table(spark, data_dir, step.table)
            receipt = {"run": run_id, "recipe": build_spec, "table": fingerprint}
            files.write_note(spark, _receipt_path(data_dir, step.table), receipt)
            written_tables.append(step.table)
        if step.table == stop_after:
            break
    return written_tables


def build_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's row count, date range and the run that wrote it, after a full build."""

    def summarize_table(table: str, date: str) -> DataFrame:
        run_id = _read_receipt(spark, data_dir, table).get("run")
        return (
            spark.read.schema(f"{date} date")
            .parquet(locate_table(spark, data_dir, table))
            .agg(
                F.lit(table).alias("table_name"),
                F.count("*").alias("n_rows"),
                F.min(date).alias("first_date"),
                F.max(date).alias("last_date"),
                F.lit(run_id).cast("int").alias("built_in_run"),
            )
        )

    return union_by_name(
        [summarize_table(table, date) for table, date in DATE_COLUMNS.items()]
    )


def _define_steps(
    spark: SparkSession,
    source_dir: str,
    data_dir: str,
    start: DateLike,
    end: DateLike,
    index_start: DateLike,
) -> list[_Step]:
    """Return the build steps in dependency order."""
    source_settings = {"source_dir": str(source_dir).rstrip("/")}
    date_range_settings = {
        **source_settings,
        "start": str(as_date(start)),
        "end": str(as_date(end)),
    }
    return [
        _Step(
            PANEL,
            source_dir,
            ["msf", "msenames", "msedelist"],
            date_range_settings,
            lambda: extracts.security_panel(spark, source_dir, data_dir, start, end),
        ),
        _Step(
            BENCHMARK,
            source_dir,
            ["msix"],
            date_range_settings,
            lambda: extracts.benchmark_extract(spark, source_dir, data_dir, start, end),
        ),
        _Step(
            MEMBERSHIP,
            source_dir,
            ["membership"],
            source_settings,
            lambda: extracts.membership_extract(spark, source_dir, data_dir),
        ),
        _Step(
            INDEX,
            data_dir,
            [PANEL, BENCHMARK, MEMBERSHIP],
            {"start": str(as_date(index_start))},
            lambda: build_index_from_extracts(spark, data_dir, index_start),
        ),
    ]


def _fingerprint_table(
    spark: SparkSession, base_dir: str, table: str
) -> dict[str, Any]:
    path = locate_table(spark, base_dir, table)
    return {
        "version": path.rpartition("/")[2],
        "content": files.fingerprint(spark, path),
    }


def _receipt_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.receipt.json"


def _read_receipt(spark: SparkSession, data_dir: str, table: str) -> dict[str, Any]:
    return files.read_metadata(spark, _receipt_path(data_dir, table)) or {}

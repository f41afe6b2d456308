"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, StructType, TimestampNTZType

from capweave.operators import tuning
from capweave.plans.catalog import build_sql_statement
from capweave.sources.schemas import SOURCES

day = dt.date.fromisoformat
parse_timestamp = dt.datetime.fromisoformat

# Config that forces small inputs through the code paths meant for very large tables.
LARGE_SCALE_CONF = {
    tuning.MIN_BLOCK_ROWS.key: "1",
    tuning.HOT_GROUP_ROWS.key: "3",
    tuning.BROADCAST_ROWS.key: "0",
    tuning.SHUFFLE_PARTITIONS.key: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def build_arrow_table(schema: StructType, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing keys are null; dates may be ISO strings."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    parsers = {DateType(): day, TimestampNTZType(): parse_timestamp}

    def parse_field(record, field):
        value = record.get(field.name)
        parse = parsers.get(field.dataType)
        return parse(value) if parse and isinstance(value, str) else value

    columns = {
        field.name: [parse_field(record, field) for record in records]
        for field in schema.fields
    }
    return pa.table(columns, schema=to_arrow_schema(schema))


def table(spark, schema: str | StructType, rows):
    """Create a DataFrame from literal rows."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(build_arrow_table(schema, rows), schema)


def write_sources(folder: Path, **rows_by_table) -> str:
    """Write every source table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SOURCES.items():
        pq.write_table(
            build_arrow_table(schema, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the source tables registered as views."""
    connection = duckdb.connect()
    for name in SOURCES:
        path = Path(source_dir) / f"{name}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(name)
    return connection


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the whole application."""


@contextmanager
def stop_at_call(owner, name: str, call: int = 1, after: bool = False):
    """Patch a function to raise ``SimulatedCrash`` before (or ``after``) the given call runs."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def inject_crash(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash(name)

    with mock.patch.object(owner, name, inject_crash):
        yield


def drop_half_of_shuffle_outputs(spark) -> int:
    """Unregister every other map output to simulate executor loss; return the number dropped."""
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    shuffles = tracker.shuffleStatuses().valuesIterator()
    num_dropped = 0
    while shuffles.hasNext():
        shuffle = shuffles.next()
        for map_index in range(0, shuffle.numAvailableMapOutputs(), 2):
            shuffle.removeMapOutput(map_index, block_manager_id)
            num_dropped += 1
    tracker.incrementEpoch()
    return num_dropped


@contextmanager
def rows_moved(spark):
    """Count the rows ``read`` from files and ``shuffled`` by jobs run in the ``with`` block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.update(
                read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
            )


def get_physical_plan(df) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_rows_equal(actual, expected, tolerance: float = 1e-12) -> None:
    """Assert that the rows match in any order, comparing floats within a tolerance."""
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        matches = len(row) == len(expected_row) and all(
            _is_close(a, b, tolerance) for a, b in zip(row, expected_row)
        )
        assert matches, f"{row} instead of {expected_row}"


def assert_matches_sql(result_df, name: str, connection) -> None:
    """Assert that the result has the same schema and rows as the job's SQL statement."""
    # Residual standard deviation is the square root of a difference, which amplifies a rounding
    # error of 1e-16 to 1e-8.
    tolerance = 1e-7 if name == "market_beta_model" else 1e-12
    assert_matches_relation(
        result_df, connection.sql(build_sql_statement(name)), tolerance
    )


def assert_matches_relation(result_df, relation, tolerance: float = 1e-12) -> None:
    """Assert that the result has the same schema and rows as a DuckDB relation."""
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
    ]
    assert result_df.dtypes == list(zip(relation.columns, expected_types))
    assert_rows_equal(result_df, relation.fetchall(), tolerance)


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        exact_values = [
            (v is None, 0 if v is None else v) for v in row if not isinstance(v, float)
        ]
        rounded_floats = [float(f"{v:.7g}") for v in row if isinstance(v, float)]
        return [v is None for v in row], exact_values, rounded_floats

    collected_rows = rows.collect() if hasattr(rows, "collect") else rows
    return sorted(map(tuple, collected_rows), key=sort_key)


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=tolerance)
    return a == b

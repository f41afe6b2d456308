"""Jobs that build the headline index from the source tables and store it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from capweave.functions.dates import DateLike
from capweave.plans.build import steps
from capweave.plans.inputs import EXTRACT_END, EXTRACT_START, INDEX_START
from capweave.sources.scratch import create_scratch_folder
from capweave.sources.tables import read_table


def index_approximations(
    spark: SparkSession,
    source_dir: str,
    data_dir: str | None = None,
    start: DateLike = EXTRACT_START,
    end: DateLike = EXTRACT_END,
    index_start: DateLike = INDEX_START,
) -> DataFrame:
    """Run the main build: store the extracts, then both reconstructions with the official index.

    Returns one row per month also present in the benchmark, with method A's columns and
    ``ret_approx_b``. Tables in ``data_dir`` that are already up to date are not rebuilt.
    """
    data_dir = data_dir or create_scratch_folder(spark)
    steps.run_build(spark, source_dir, data_dir, start, end, index_start)
    return read_table(spark, data_dir, steps.INDEX)


def full_build_with_restart(
    spark: SparkSession,
    source_dir: str,
    data_dir: str | None = None,
    start: DateLike = EXTRACT_START,
    end: DateLike = EXTRACT_END,
) -> DataFrame:
    """Build in two runs, stopping after the extracts, and report which run wrote each table.

    This is a restart smoke test for a new environment: the second run must write only the index.
    Starting from an empty directory, ``built_in_run`` is 1 for the extracts and 2 for the index.
    """
    data_dir = data_dir or create_scratch_folder(spark)
    steps.run_build(
        spark, source_dir, data_dir, start, end, stop_after=steps.MEMBERSHIP
    )
    steps.run_build(spark, source_dir, data_dir, start, end)
    return steps.build_report(spark, data_dir)

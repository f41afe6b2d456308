"""Streaming jobs must match the batch results despite restarts and late or duplicate data."""

from __future__ import annotations

import json
import os
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from capweave.plans.feeds import jobs
from capweave.sources import files, layered
from capweave.sources.layered import LayeredTable, layered_path
from capweave.sources.tables import read_source, store_table, table_bytes, table_path
from capweave.streaming import queries
from capweave.streaming.feeds import stream_source_table, read_feed
from capweave.streaming.sinks import StreamTarget
from tests.awkward import make_edge_case_tables
from tests.by_hand import reference_panel_rows
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    stop_at_call,
)

pytestmark = pytest.mark.usefixtures("as_if_huge")

FEEDS = {
    jobs.stream_price_upsert: "msf_updates",
    jobs.stream_equal_weighted_index: "msf",
    jobs.stream_panel_enrichment: "msf_updates",
    jobs.stream_hourly_weighted_rate: "repo_trades",
}


def list_commit_files(data_dir):
    return sorted(data_dir.glob("*.checkpoint/commits/[0-9]*"))


def assert_matches_expected(result, job, awkward_dir):
    if job is not jobs.stream_panel_enrichment:
        assert_matches_sql(result, job.__name__, connect_duckdb(awkward_dir))
        return
    tables = make_edge_case_tables()
    active_updates = {
        row["update_id"]: row for row in tables["msf_updates"] if not row["withdrawn"]
    }
    expected = reference_panel_rows(
        active_updates.values(), tables["msenames"], tables["msedelist"]
    )
    assert len(result.columns) == 25
    assert_rows_equal(
        result, [[row[name] for name in result.columns] for row in expected]
    )


def copy_sources_with_empty_feed(awkward_dir, tmp_path, table_name):
    """Copy the sources, replacing one table with an empty feed directory.

    Return the new source directory, the feed directory and the table's original rows.
    """
    source_dir = str(shutil.copytree(awkward_dir, tmp_path / "in"))
    feed_dir = Path(table_path(source_dir, table_name))
    rows = pq.read_table(feed_dir)
    feed_dir.unlink()
    feed_dir.mkdir()
    return source_dir, feed_dir, rows


@pytest.mark.parametrize(
    ("job", "owner", "step", "call"),
    [
        (jobs.stream_price_upsert, LayeredTable, "append", 2),
        (jobs.stream_equal_weighted_index, LayeredTable, "append", 2),
        (jobs.stream_panel_enrichment, LayeredTable, "append", 2),
        (jobs.stream_hourly_weighted_rate, LayeredTable, "append", 3),
        (jobs.stream_hourly_weighted_rate, LayeredTable, "append", 4),
    ],
)
def test_replaying_written_but_uncommitted_batch_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch, job, owner, step, call
):
    monkeypatch.setattr(layered, "FAN_IN", 3)
    with stop_at_call(owner, step, call, after=True), pytest.raises(
        StreamingQueryException
    ):
        job(spark, awkward_dir, str(tmp_path))
    assert len(list_commit_files(tmp_path)) == 1

    resumed = job(spark, awkward_dir, str(tmp_path))

    assert len(list_commit_files(tmp_path)) == jobs.MIN_BATCHES
    assert_matches_expected(resumed, job, awkward_dir)


def test_partially_appended_batch_completes_on_restart(spark, awkward_dir, tmp_path):
    with stop_at_call(files, "create_note", call=2), pytest.raises(
        StreamingQueryException
    ):
        jobs.stream_panel_enrichment(spark, awkward_dir, str(tmp_path))
    resumed = jobs.stream_panel_enrichment(spark, awkward_dir, str(tmp_path))
    assert_matches_expected(resumed, jobs.stream_panel_enrichment, awkward_dir)


@pytest.mark.parametrize("n_files", [1, 2, 6])
@pytest.mark.parametrize("job", FEEDS)
def test_late_files_are_ingested_on_next_run(
    spark, awkward_dir, tmp_path, job, n_files
):
    source_dir, feed_dir, rows = copy_sources_with_empty_feed(
        awkward_dir, tmp_path, FEEDS[job]
    )
    midpoint = len(rows) // 2
    for i in range(n_files):
        pq.write_table(rows[i:midpoint:n_files], feed_dir / f"early-{i}.parquet")
    job(spark, source_dir, str(tmp_path / "out"))

    pq.write_table(rows[midpoint:], feed_dir / "late.parquet")
    os.utime(feed_dir / "late.parquet", (0, 0))

    assert_matches_expected(
        job(spark, source_dir, str(tmp_path / "out")), job, awkward_dir
    )


def test_panel_deduplicates_redelivered_updates(spark, awkward_dir, tmp_path):
    source_dir, feed_dir, rows = copy_sources_with_empty_feed(
        awkward_dir, tmp_path, "msf_updates"
    )
    for name in ("first", "again"):
        pq.write_table(rows, feed_dir / f"{name}.parquet")
        panel = jobs.stream_panel_enrichment(spark, source_dir, str(tmp_path / "out"))
        assert_matches_expected(panel, jobs.stream_panel_enrichment, awkward_dir)


def test_batches_respect_byte_limit_and_small_files_are_not_copied(
    spark, awkward_dir, tmp_path
):
    source_dir, feed_dir, rows = copy_sources_with_empty_feed(
        awkward_dir, tmp_path, "msf"
    )
    for i in range(8):
        pq.write_table(rows[i::8], feed_dir / f"part-{i}.parquet")
    max_bytes = int(table_bytes(spark, source_dir, "msf") * 0.3)

    index = jobs.stream_equal_weighted_index(
        spark, source_dir, str(tmp_path / "out"), max_bytes
    )

    assert not list(tmp_path.glob("out/*.landing/*.parquet"))
    logs = list(tmp_path.glob("out/*.checkpoint/sources/0/[0-9]*"))
    assert len(logs) == 4
    for log in logs:
        paths = [json.loads(line)["path"] for line in log.read_text().splitlines()[1:]]
        assert (
            sum(Path(path.removeprefix("file://")).stat().st_size for path in paths)
            <= max_bytes
        )
    assert_matches_expected(index, jobs.stream_equal_weighted_index, awkward_dir)


def test_crash_during_rewrite_leaves_previous_version_readable(
    spark, awkward_dir, tmp_path
):
    index_table = queries.open_index_table(
        spark, layered_path(tmp_path, "live_market_index")
    )
    with stop_at_call(LayeredTable, "append", call=3), pytest.raises(
        StreamingQueryException
    ):
        jobs.stream_equal_weighted_index(spark, awkward_dir, str(tmp_path))
    rows_before = index_table.read().collect()

    crash = stop_at_call(DataFrameWriter, "parquet", call=2, after=True)
    with crash, pytest.raises(StreamingQueryException):
        jobs.stream_equal_weighted_index(spark, awkward_dir, str(tmp_path))

    assert rows_before
    assert_rows_equal(index_table.read(), rows_before)


def test_resume_fails_if_source_table_was_replaced(spark, awkward_dir, tmp_path):
    prices = read_source(spark, awkward_dir, "msf")
    landing_dir = str(tmp_path / "landing")
    store_table(prices, tmp_path, "msf")
    stream_source_table(spark, str(tmp_path), "msf", landing_dir, 2**30)
    store_table(prices, tmp_path, "msf")
    with pytest.raises(RuntimeError, match="msf was replaced"):
        stream_source_table(spark, str(tmp_path), "msf", landing_dir, 2**30)


def test_running_stream_updates_table_as_late_files_arrive(
    spark, awkward_dir, tmp_path
):
    trades = read_source(spark, awkward_dir, "repo_trades")
    feed_dir = str(tmp_path / "feed")
    trades.filter("month(trade_ts) = 3").write.parquet(feed_dir)
    target = StreamTarget(
        str(tmp_path / "hours"), str(tmp_path / "state"), "100 milliseconds"
    )

    query = queries.start_hourly_rates(
        read_feed(spark, feed_dir, "repo_trades"), target
    )
    try:
        query.processAllAvailable()
        hourly_rates = queries.hourly_rates(spark, target.path)
        assert_rows_equal(
            hourly_rates.selectExpr("month(hour_start)").distinct(), [(3,)]
        )
        trades.write.mode("append").parquet(feed_dir)
        query.processAllAvailable()
        assert not query.lastProgress.stateOperators
    finally:
        query.stop()

    hourly_rates = queries.hourly_rates(spark, target.path)
    assert_matches_sql(
        hourly_rates, "stream_hourly_weighted_rate", connect_duckdb(awkward_dir)
    )

"""Micro-batch I/O must be proportional to the batch size, regardless of the table size."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from capweave.securities.updates import open_price_table
from capweave.sources import layered
from capweave.sources.commits import CommitLog
from capweave.sources.layered import LayeredTable
from capweave.sources.schemas import DELISTINGS, NAMES, SOURCES
from capweave.streaming import queries
from capweave.streaming.feeds import read_feed
from capweave.streaming.sinks import StreamTarget
from tests.support import build_arrow_table, table

BATCHES, BATCH_ROWS = 20, 500
FIRST_DAY = dt.datetime(2020, 1, 1)


def row(number: int) -> dict:
    """Build a record with both price update and trade fields. Each batch gets a distinct date."""
    timestamp = FIRST_DAY + dt.timedelta(
        days=number // BATCH_ROWS, minutes=number % BATCH_ROWS
    )
    price = {
        "permno": number % BATCH_ROWS,
        "permco": 1,
        "date": timestamp.date(),
        "ret": number**-0.5,
    }
    trade = {
        "trade_id": number,
        "trade_ts": timestamp,
        "trade_direction": "RECEIVED",
        "rate": 1.0,
    }
    return {
        "update_id": number,
        "issued_at": timestamp,
        "withdrawn": False,
        **price,
        **trade,
    }


def feed(spark, folder: Path, name: str):
    """Stream equal-sized batches, with late duplicates from batches 1 and (n + 1) // 2 in batch n."""
    folder.mkdir()
    for batch in range(1, BATCHES + 1):
        new_ids = range(batch * BATCH_ROWS, (batch + 1) * BATCH_ROWS)
        duplicate_ids = BATCH_ROWS, (batch + 1) // 2 * BATCH_ROWS + 1
        path = folder / f"{batch}.parquet"
        pq.write_table(
            build_arrow_table(SOURCES[name], map(row, [*new_ids, *duplicate_ids])), path
        )
        os.utime(path, (batch, batch))
    return read_feed(spark, str(folder), name, batch_bytes=1)


def upsert_prices(spark, folder, target):
    queries.start_price_upsert(
        feed(spark, folder, "msf_updates"), target
    ).awaitTermination()
    return open_price_table(spark, target.path).read().count()


def append_panel(spark, folder, target):
    name_history = [
        (permno, "2000-01-01", "2030-01-01", 10) for permno in range(BATCH_ROWS)
    ]
    static_tables = table(spark, NAMES, name_history), table(spark, DELISTINGS, [])
    price_updates = feed(spark, folder, "msf_updates")
    queries.start_panel_append(price_updates, *static_tables, target).awaitTermination()
    return queries.open_panel_table(spark, target.path).read().count()


def sum_trades(spark, folder, target):
    queries.start_hourly_rates(
        feed(spark, folder, "repo_trades"), target
    ).awaitTermination()
    return queries.hourly_rates(spark, target.path).groupBy().sum("n_trades").first()[0]


@pytest.fixture
def traffic(monkeypatch, tmp_path):
    """Track the bytes each batch reads for deduplication and writes to its own layers."""
    bytes_read, bytes_written = Counter(), Counter()
    original_init = LayeredTable.__init__
    original_lookup = LayeredTable.without_stored
    original_stage = LayeredTable.stage

    def record_bytes(counter: Counter, paths) -> None:
        batch = len(list(tmp_path.glob("state/commits/[0-9]*")))
        counter[batch] += sum(map(os.path.getsize, paths))

    def init_with_small_files(self, *args):
        original_init(self, *args, file_rows=BATCH_ROWS)

    def tracked_lookup(self, rows):
        new_rows = original_lookup(self, rows)
        record_bytes(
            bytes_read,
            (
                urlparse(uri).path
                for uri in new_rows.inputFiles()
                if self.log.path in uri
            ),
        )
        return new_rows

    def tracked_stage(self, rows):
        layer = original_stage(self, rows)
        record_bytes(bytes_written, Path(self.log.folder(layer.folder)).glob("part*"))
        return layer

    monkeypatch.setattr(LayeredTable, "__init__", init_with_small_files)
    monkeypatch.setattr(LayeredTable, "without_stored", tracked_lookup)
    monkeypatch.setattr(LayeredTable, "stage", tracked_stage)
    return bytes_read, bytes_written


@pytest.mark.parametrize("stream", [upsert_prices, append_panel, sum_trades])
def test_io_per_batch_is_constant_excluding_compaction(
    spark, tmp_path, traffic, stream
):
    target = StreamTarget(
        str(tmp_path / "table"), str(tmp_path / "state"), partitions=1
    )
    assert stream(spark, tmp_path / "feed", target) == BATCHES * BATCH_ROWS

    bytes_read, bytes_written = traffic
    # The first batch duplicates its own rows, so it writes two rows fewer than the others.
    batch_bytes = min(bytes_written[batch] for batch in range(1, BATCHES))
    assert (
        len(bytes_written) == BATCHES
        and max(bytes_written.values()) < 1.2 * batch_bytes
    )
    # Each of the two late duplicates requires reading one batch-sized file.
    assert (
        not bytes_read
        if stream is upsert_prices
        else 0 < max(bytes_read.values()) < 2 * 1.2 * batch_bytes
    )
    assert len(CommitLog(spark, target.path).latest()["layers"]) < layered.FAN_IN

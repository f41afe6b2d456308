"""Sink configuration and startup for streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from capweave.operators.tuning import SHUFFLE_PARTITIONS
from capweave.session import session_settings


@dataclass(frozen=True)
class StreamTarget:
    """A stream's output path and checkpoint location; both must be on shared storage.

    With a trigger ``interval`` such as ``"1 minute"`` the query runs until stopped. Otherwise it
    processes the available files and terminates. ``partitions`` fixes the number of shuffle and
    state partitions for the checkpoint's lifetime; it defaults to the session's shuffle partitions.
    """

    path: str
    checkpoint: str
    interval: str | None = None
    partitions: int | None = None

    def start(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a ``foreachBatch`` query. ``write_batch`` must be idempotent, as batches can replay."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode(output_mode)
            .foreachBatch(write_batch)
            .trigger(**trigger)
        )
        settings = (
            {SHUFFLE_PARTITIONS.key: str(self.partitions)} if self.partitions else {}
        )
        # A query copies the session's settings when it starts.
        with session_settings(df.sparkSession, settings):
            return writer.option("checkpointLocation", self.checkpoint).start()

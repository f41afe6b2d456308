"""Session settings that tune partitioning and join strategies. They never affect results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer session setting with a default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)

# Minimum rows per block when splitting an ordered table.
MIN_BLOCK_ROWS = Setting("spark.capweave.minBlockRows", 20_000)

# Approximate row count at which a group is treated as skewed and spread across tasks.
HOT_GROUP_ROWS = Setting("spark.capweave.hotGroupRows", 50_000)

# Maximum row count for broadcasting a table of short keys.
BROADCAST_ROWS = Setting("spark.capweave.broadcastRows", 1_000_000)

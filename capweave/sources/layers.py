"""Layers: folders of Parquet files in key-sorted runs, with per-file min/max key statistics."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

from capweave.functions.columns import all_not_null
from capweave.sources import files
from capweave.sources.commits import CommitLog

# The integer partition column that splits one write into multiple layers.
PART = "layer_part"
RANGES_FILENAME = "_ranges.json"
MAX_PUSHED_RANGES = 64

# An integer, or a date or timestamp as a string, which preserves its sort order.
Bound = int | str
Range = tuple[Bound, Bound]


class Layer(NamedTuple):
    """A layer's folder name, row and file counts, and the min and max of its first key column."""

    folder: str
    rows: int
    files: int
    low: Bound
    high: Bound


def write_layers(
    log: CommitLog,
    rows: DataFrame,
    key: Sequence[str],
    file_rows: int,
    in_order: DataFrame | None = None,
) -> dict[int, Layer]:
    """Write one uncommitted layer per non-empty ``PART`` partition, in a single job.

    Rows are range-partitioned on all key columns, so a skewed first column is still split across
    tasks. Key ranges are collected to the driver at one row per file, like any file listing.

    ``in_order`` holds presorted rows from another layer, which are copied with no shuffle or sort.
    They form a single layer together with ``rows``.
    """
    sort_columns = [PART, *key]
    sorted_df = rows.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    with log.draft() as staging_folder:
        if in_order is None:
            writer, target = sorted_df.write.partitionBy(PART), staging_folder
        else:
            writer, target = (
                in_order.unionByName(sorted_df.drop(PART)).write,
                f"{staging_folder}/{PART}=0",
            )
        writer.option("maxRecordsPerFile", file_rows).parquet(log.folder(target))

        stats_by_partition = defaultdict(list)
        written_df = log.spark.read.schema(rows.schema).parquet(
            log.folder(staging_folder)
        )
        for stats in _compute_file_stats(written_df, key):
            if not stats.keyed:
                raise ValueError(f"rows for {log.path} have a null in {', '.join(key)}")
            stats_by_partition[stats[PART]].append(stats)

        layers = {}
        for partition, file_stats in stats_by_partition.items():
            folder, file_ranges = f"{staging_folder}/{PART}={partition}", {
                f.name: [f.low, f.high] for f in file_stats
            }
            files.write_note(
                log.spark, f"{log.folder(folder)}/{RANGES_FILENAME}", file_ranges
            )
            layers[partition] = Layer(
                folder,
                sum(f.rows for f in file_stats),
                len(file_stats),
                *covering_range(file_stats),
            )
    if not layers:
        log.discard(staging_folder)
    return layers


def covering_range(layers: Sequence[Layer]) -> Range:
    """Return the smallest key range that covers all the layers."""
    return min(layer.low for layer in layers), max(layer.high for layer in layers)


def occupied_ranges(
    rows: DataFrame, column: str, bounds: Range, n_bins: int
) -> list[Range]:
    """Return up to ``n_bins + 1`` sorted ranges covering an integer column's values in ``bounds``.

    An outlier gets its own range instead of widening the others.
    """
    low, high = bounds
    bin_index = F.floor(
        (F.col(column).cast("double") - float(low)) / ((high - low + 1) / n_bins)
    )
    grouped = rows.filter(F.col(column).between(low, high)).groupBy(bin_index)
    return sorted(
        tuple(row[1:]) for row in grouped.agg(F.min(column), F.max(column)).collect()
    )


def prune_files(
    log: CommitLog, layers: Sequence[Layer], ranges: Sequence[Range]
) -> list[str]:
    """Return the paths of files whose key range overlaps any of the sorted, disjoint ``ranges``."""

    def overlaps(low: Bound, high: Bound) -> bool:
        index = bisect_left(ranges, low, key=lambda bounds: bounds[1])
        return index < len(ranges) and ranges[index][0] <= high

    folders = (
        log.folder(layer.folder) for layer in layers if overlaps(layer.low, layer.high)
    )
    return [
        f"{folder}/{name}"
        for folder in folders
        for name, bounds in files.read_metadata(
            log.spark, f"{folder}/{RANGES_FILENAME}"
        ).items()
        if overlaps(*bounds)
    ]


def build_range_filter(field: StructField, ranges: Sequence[Range]) -> Column:
    """Build a Parquet pushdown filter for page skipping, merging the closest ranges if too many."""
    if len(ranges) > MAX_PUSHED_RANGES:
        indices_by_gap = sorted(
            range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
        )
        split_points = [
            0,
            *sorted(indices_by_gap[: MAX_PUSHED_RANGES - 1]),
            len(ranges),
        ]
        ranges = [
            (ranges[start][0], ranges[stop - 1][1])
            for start, stop in pairwise(split_points)
        ]
    literals = (
        (F.lit(bound).cast(field.dataType) for bound in bounds) for bounds in ranges
    )
    return reduce(
        or_, (F.col(field.name).between(*bounds) for bounds in literals), F.lit(False)
    )


def _compute_file_stats(written: DataFrame, key: Sequence[str]) -> list:
    bound_type = (
        "long"
        if isinstance(written.schema[key[0]].dataType, IntegralType)
        else "string"
    )
    by_file = written.groupBy(PART, F.col("_metadata.file_name").alias("name"))
    return by_file.agg(
        F.count("*").alias("rows"),
        F.min(key[0]).cast(bound_type).alias("low"),
        F.max(key[0]).cast(bound_type).alias("high"),
        F.every(all_not_null(key)).alias("keyed"),
    ).collect()

"""Set operations that compare two tables by key or by full row. All comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capweave.functions.columns import all_of, quoted
from capweave.functions.stats import SKETCH_BITS
from capweave.operators.joins import join_null_safe
from capweave.operators.reshape import rename_duplicate_columns
from capweave.sources.scratch import materialize


def key_presence(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the union of both tables' distinct keys, flagged ``in_left`` and ``in_right``."""
    return (
        _union_tagged_keys(left, right, on)
        .groupBy(*on)
        .agg(F.max("_is_left").alias("in_left"), (~F.min("_is_left")).alias("in_right"))
    )


def key_union(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the distinct keys present in either table."""
    return key_presence(left, right, on).select(*on)


def key_intersection(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the distinct keys present in both tables."""
    return key_presence(left, right, on).filter("in_left AND in_right").select(*on)


def merge_stats(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return a single row of counts and match rates for the two tables' distinct join keys."""
    counts = key_presence(left, right, on).selectExpr(
        "count_if(in_left) AS n_left",
        "count_if(in_right) AS n_right",
        "count(*) AS n_union",
        "count_if(in_left AND in_right) AS n_intersection",
    )
    return counts.selectExpr(
        "*",
        "n_union - n_intersection AS n_unmatched",
        "n_left - n_intersection AS n_left_only",
        "n_right - n_intersection AS n_right_only",
        "try_divide(n_intersection, n_union) AS share_of_union",
        "try_divide(n_intersection, n_left) AS share_of_left",
        "try_divide(n_intersection, n_right) AS share_of_right",
    )


def approx_merge_stats(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Estimate the key counts in ``merge_stats``, shuffling only HyperLogLog sketches, not keys."""
    keys = _union_tagged_keys(left, right, on)
    # xxhash64 skips nulls, so hash each column's null flag as well.
    key_hash = F.xxhash64(*on, *(F.isnull(name) for name in on))
    sketches = keys.groupBy("_is_left").agg(
        F.hll_sketch_agg(key_hash, SKETCH_BITS).alias("sketch")
    )
    estimates = sketches.selectExpr(
        "coalesce(max(IF(_is_left, hll_sketch_estimate(sketch), 0)), 0) AS approx_left",
        "coalesce(max(IF(_is_left, 0, hll_sketch_estimate(sketch))), 0) AS approx_right",
        "hll_sketch_estimate(hll_union_agg(sketch)) AS approx_union",
    )
    overlap = (
        "least(approx_left + approx_right - approx_union, approx_left, approx_right)"
    )
    return estimates.selectExpr("*", f"greatest({overlap}, 0) AS approx_intersection")


def row_difference(
    left: DataFrame, right: DataFrame, on: Sequence[str] | None = None
) -> DataFrame:
    """Anti-join ``left`` against ``right`` on the ``on`` columns (by default, all shared columns).

    Unlike ``EXCEPT [ALL]``, this keeps all unmatched duplicates, and one match removes them all.
    """
    join_keys = (
        [name for name in left.columns if name in right.columns] if on is None else on
    )
    return join_null_safe(left, right.select(*join_keys), join_keys, "left_anti")


def with_row_locations(source_df: DataFrame) -> DataFrame:
    """Prepend ``source_folder``, ``source_file`` and ``row_number`` columns to each row.

    ``source_df`` must be a Parquet scan, optionally filtered. The row number is the reader's
    zero-based index into the unfiltered file, so it does not depend on how the scan is split.
    """
    metadata = source_df.metadataColumn("_metadata")
    path = F.url_decode(F.replace(metadata["file_path"], F.lit("+"), F.lit("%2B")))
    with_locations = source_df.select(
        F.regexp_replace(path, "/[^/]*$", "").alias("source_folder"),
        F.substring_index(path, "/", -1).alias("source_file"),
        metadata["row_index"].alias("row_number"),
        "*",
    )
    return rename_duplicate_columns(with_locations)


def locate_missing_rows(
    source_df: DataFrame,
    target_df: DataFrame,
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return every source row missing from the target, including duplicates, with its location.

    This is ``row_difference`` for a table without a key: all shared columns are compared.
    ``column_mapping`` maps source column names to target names where they differ. Duplicates in
    ``target_df`` are reduced map-side before the shuffle.
    """
    with_locations = with_row_locations(source_df)
    source_cols = with_locations.columns[-len(source_df.columns) :]
    target_cols = ((column_mapping or {}).get(name, name) for name in source_df.columns)
    shared_cols = {
        source: target
        for source, target in zip(source_cols, target_cols)
        if target in target_df.columns
    }
    if not shared_cols:
        raise ValueError("the tables have no column in common")
    join_keys = [f"_compared_{i}" for i in range(len(shared_cols))]
    distinct_target = (
        target_df.select(*map(quoted, shared_cols.values())).toDF(*join_keys).distinct()
    )
    keys_match = all_of(
        F.col(quoted(name)).eqNullSafe(F.col(key))
        for name, key in zip(shared_cols, join_keys)
    )
    return with_locations.join(materialize(distinct_target), keys_match, "left_anti")


def _union_tagged_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    left_keys = left.select(*on, F.lit(True).alias("_is_left"))
    return left_keys.union(right.select(*on, F.lit(False)))

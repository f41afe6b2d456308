"""User-defined Python aggregations and transforms over groups of any size.

``applyInPandas`` loads a whole group into one task, so a hot group can exhaust its memory. Here an
aggregation is defined in three steps instead: aggregate a subset of a group's rows into a partial
state, merge two states, and convert the final state into the summary. Rows are aggregated map-side,
so only states are shuffled. A row with a null in its group key belongs to no group.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice, pairwise
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from capweave.functions.columns import quoted
from capweave.operators.groups import MAX_HOT_GROUPS
from capweave.operators.tuning import HOT_GROUP_ROWS
from capweave.sources.scratch import materialize

# Pickle this module by value so executors only need the third-party packages installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A task flushes its partial states once it has buffered this many groups.
OPEN_GROUPS = 100_000
_BATCH_ROWS = 1024

State = TypeVar("State")


@dataclass(frozen=True)
class GroupSummary(Generic[State]):
    """A user-defined aggregation that summarises a group.

    ``partial`` receives ``columns`` for one or more rows of a group. ``merge`` may receive states
    in any order. ``finish`` returns the fields of the ``returns`` schema, e.g. ``"n bigint"``;
    missing fields are null. States are pickled, so use plain data such as numbers, tuples, counters
    or arrays.
    """

    columns: Sequence[str]
    returns: str
    partial: Callable[[pa.RecordBatch], State]
    merge: Callable[[State, State], State]
    finish: Callable[[State], Mapping[str, Any]]


@dataclass(frozen=True)
class RowTransform:
    """A user-defined transform that computes new columns from rows and their group summaries.

    ``apply`` receives ``columns`` for rows from many groups, plus a row-aligned batch of summaries.
    It returns an Arrow or NumPy array for each field of ``returns``; NaN is converted to null.
    """

    columns: Sequence[str]
    returns: str
    apply: Callable[[pa.RecordBatch, pa.RecordBatch], Mapping[str, Any]]


def summarise_groups(
    df: DataFrame, by: Sequence[str], summary: GroupSummary
) -> DataFrame:
    """Return one row per group with its key columns and summary fields."""
    keys = (F.col(key).alias(name) for key, name in zip(_key_names(by), by))
    return _compute_summaries(df, by, summary).select(*keys, "_summary.*")


def transform_groups(
    df: DataFrame, by: Sequence[str], summary: GroupSummary, transform: RowTransform
) -> DataFrame:
    """Add the transform's output columns to every row, replacing columns with the same names.

    Rows with a null group key get nulls and are never passed to user code. The input is read twice.
    Spark broadcasts the summaries if their materialized size allows, which avoids shuffling the
    rows. Otherwise a salted join spreads a hot group's rows across replicas of its summary.
    """
    keys = _key_names(by)
    summaries = materialize(_compute_summaries(df, by, summary))
    n_salts = F.expr(
        f"int(ceil(_rows / {HOT_GROUP_ROWS.of(df.sparkSession)})) AS _shares"
    )
    hot_keys = (
        summaries.select(*keys, n_salts)
        .where("_shares > 1")
        .orderBy(F.desc("_shares"), *keys)
    )
    replicated = summaries.select(*keys, "_summary", n_salts).selectExpr(
        *keys, "_summary", "explode(sequence(0, _shares - 1)) AS _salt"
    )
    keyed = df.select(*_keys(by), F.struct("*").alias("_row"))
    # Salt by input partition ID: it splits even identical rows and is deterministic on retry.
    salted = keyed.join(
        F.broadcast(hot_keys.limit(MAX_HOT_GROUPS)), keys, "left"
    ).withColumn("_salt", F.spark_partition_id() % F.coalesce("_shares", F.lit(1)))

    return_type = StructType.fromDDL(transform.returns)
    arrow_type = to_arrow_type(return_type)

    def apply_transform(rows: pa.Array, row_summaries: pa.Array) -> pa.Array:
        has_group = row_summaries.is_valid().to_numpy(zero_copy_only=False)
        if not has_group.any():
            return pa.nulls(len(rows), arrow_type)
        batches = (
            pa.RecordBatch.from_struct_array(array.filter(has_group))
            for array in (rows, row_summaries)
        )
        result = transform.apply(*batches)
        columns = [
            _nan_to_null(pa.array(result[field.name], from_pandas=True))
            for field in arrow_type
        ]
        output = pa.StructArray.from_arrays(columns, return_type.names).cast(arrow_type)
        return output.take(pa.array(np.cumsum(has_group) - 1, mask=~has_group))

    inputs = F.struct(*(F.col("_row")[name].alias(name) for name in transform.columns))
    transformed = salted.join(replicated, [*keys, "_salt"], "left").select(
        "_row",
        F.arrow_udf(apply_transform, return_type)(inputs, "_summary").alias("_new"),
    )
    sources = dict.fromkeys(df.columns, "_row") | dict.fromkeys(
        return_type.names, "_new"
    )
    return transformed.select(
        *(F.col(source)[name].alias(name) for name, source in sources.items())
    )


def merge_states(
    states: DataFrame,
    merge: Callable[[State, State], State],
    finish: Callable[[State], Mapping[str, Any]],
    return_type: StructType,
) -> DataFrame:
    """Merge partial states into one row per key. Input rows are key columns, then a pickled state.

    Each key's states are merged incrementally, so a task holds only two at a time.
    """
    keys = states.columns[:-1]
    schema = StructType(states.schema.fields[:-1] + return_type.fields)
    arrow_schema = to_arrow_schema(schema)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def merge_group(key: tuple, rows: Iterable[tuple]) -> tuple:
            result = finish(reduce(merge, (pickle.loads(row[-1]) for row in rows)))
            return *key, *(result[name] for name in return_type.names)

        rows = (row for batch in batches for row in _iter_tuples(batch.columns))
        groups = groupby(rows, lambda row: row[:-1])
        return _iter_record_batches(
            (merge_group(key, group) for key, group in groups), arrow_schema
        )

    return (
        states.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(merge_partition, schema)
    )


def _compute_summaries(
    df: DataFrame, by: Sequence[str], summary: GroupSummary
) -> DataFrame:
    """Return each group's key, row count (``_rows``) and ``_summary``."""
    if not by or not summary.columns:
        raise ValueError("name at least one column to group by and one to summarise")
    keys = _key_names(by)
    inputs = F.struct(*map(quoted, summary.columns)).alias("_inputs")
    keyed = df.select(*_keys(by), inputs).dropna(subset=keys)
    schema = StructType(keyed.schema.fields[:-1]).add("_state", "binary")
    arrow_schema = to_arrow_schema(schema)

    def merge(left: tuple[int, Any], right: tuple[int, Any]) -> tuple[int, Any]:
        return left[0] + right[0], summary.merge(left[1], right[1])

    def finish(state: tuple[int, Any]) -> dict[str, Any]:
        return {"_rows": state[0], "_summary": dict(summary.finish(state[1]))}

    def iter_states(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, Any]]:
        buffer: dict[tuple, tuple[int, Any]] = {}
        for batch in batches:
            for key, rows in _iter_groups(batch):
                state = len(rows), summary.partial(rows)
                buffer[key] = merge(buffer[key], state) if key in buffer else state
            if len(buffer) >= OPEN_GROUPS:
                yield from buffer.items()
                buffer = {}
        yield from buffer.items()

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _iter_record_batches(
            ((*key, pickle.dumps(state)) for key, state in iter_states(batches)),
            arrow_schema,
        )

    return_type = (
        StructType()
        .add("_rows", "long")
        .add("_summary", StructType.fromDDL(summary.returns))
    )
    return merge_states(
        keyed.mapInArrow(aggregate_partition, schema), merge, finish, return_type
    )


def _iter_groups(batch: pa.RecordBatch) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield each group key in a batch with its rows, unpacked from the last (struct) column."""
    keys = batch.schema.names[:-1]
    indexed = pa.table([*batch.columns[:-1], np.arange(len(batch))], [*keys, "at"])
    groups = indexed.group_by(keys, use_threads=False).aggregate([("at", "list")])
    row_indices = groups["at_list"].combine_chunks()
    rows = pa.RecordBatch.from_struct_array(
        batch.columns[-1].take(row_indices.flatten())
    )
    bounds = pairwise(row_indices.offsets.to_pylist())
    for key, (start, stop) in zip(_iter_tuples(groups.select(keys).columns), bounds):
        yield key, rows.slice(start, stop - start)


def _key_names(by: Sequence[str]) -> list[str]:
    return [f"_key_{i}" for i in range(len(by))]


def _keys(by: Sequence[str]) -> list[Column]:
    return [F.col(quoted(name)).alias(key) for name, key in zip(by, _key_names(by))]


def _iter_tuples(columns: Sequence[pa.Array]) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in columns))


def _iter_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _BATCH_ROWS)):
        typed_columns = zip(zip(*chunk), schema.types)
        columns = [
            pa.array(values, dtype, from_pandas=True) for values, dtype in typed_columns
        ]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


def _nan_to_null(values: pa.Array) -> pa.Array:
    is_float = pa.types.is_floating(values.type)
    return pc.if_else(values.is_nan(), None, values) if is_float else values

"""Helpers for running Arrow UDFs over columns in slices of bounded size."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capweave.functions.columns import ColumnOrName, as_column

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
SLICE_BYTES = 1 << 19
SLICE_ROWS = 1024

T = TypeVar("T")


def sanitize_text(column: ColumnOrName) -> Column:
    """Cast to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(as_column(column).cast("string"), F.lit("")))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set an Arrow batch size limit suited to long texts, unless the session already has one.

    This is optional, but reduces the operators' memory usage. Jobs call it at startup.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, str(BATCH_BYTES))


def apply_in_slices(
    func: Callable[..., pa.Array], return_type: str, *columns: ColumnOrName
) -> Column:
    """Apply a function that takes one Arrow array per column and returns one value per row.

    Each call receives about ``SLICE_BYTES`` of the first column, so memory usage depends on the
    longest value rather than the partition size. Individual values are never split.
    """

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for start, stop in slice_bounds(arrays[0]):
                yield func(*(array[start:stop] for array in arrays))
        # The worker process outlives the task and would otherwise hold this memory while idle.
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, return_type)(*columns)


def broadcast_model(spark: SparkSession, model: T) -> Broadcast[T]:
    """Broadcast a model together with its code. Each worker process deserializes it once."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def slice_bounds(values: pa.Array) -> Iterator[tuple[int, int]]:
    """Return (start, stop) pairs that slice a string, binary or list array by size and row count."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = np.maximum(
        length_fn(values).fill_null(0).to_numpy(), SLICE_BYTES // SLICE_ROWS
    )
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // SLICE_BYTES
    return pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(values)]
    )


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array with one field per keyword argument."""
    return pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], list(fields)
    )


def list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive Arrow lists of the given ``lengths``."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into columns, evaluating it once and replacing columns of the same name."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)

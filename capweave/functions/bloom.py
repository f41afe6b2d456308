"""A runtime Bloom filter, built during query execution and probed in generated code.

Applied to the scan of a large table, it drops most unmatched rows before the shuffle of a join
whose other side is too large to broadcast. Spark injects runtime filters only for a small side with
a selective predicate; this one supports any join keys, including derived keys such as a year.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capweave.functions.columns import ColumnOrName, as_column

# Each key sets bits in a single 64-bit word. Four keys per word give about 0.5% false positives.
NUM_HASH_BITS = 4
KEYS_PER_WORD = 4
# Limits the filter sent to each executor to 16 MiB, regardless of the number of keys.
MAX_WORDS = 1 << 21
# At this load the false positive rate exceeds 50%, so the filter is not worth building.
SATURATED_KEYS_PER_WORD = 32


def might_match(
    keys: DataFrame, probe_cols: Sequence[ColumnOrName], n_keys: int
) -> Column:
    """Test whether ``probe_cols`` match a row of ``keys``, allowing false positives; never null.

    ``n_keys`` is the estimated distinct key count. It sizes the filter, so a bad estimate affects
    only performance. The probe columns must have the same types as the keys, or narrower ones.
    """
    if n_keys > SATURATED_KEYS_PER_WORD * MAX_WORDS:
        return F.lit(True)
    n_words = min(n_keys // KEYS_PER_WORD + 1, MAX_WORDS)
    zero_words = keys.sparkSession.range(n_words, numPartitions=1).select(
        "id", F.lit(0)
    )
    key_masks = keys.select(
        *_word_index_and_mask(F.xxhash64(*keys.columns), n_words)
    ).toDF("at", "bits")
    words = (
        key_masks.union(zero_words).groupBy("at").agg(F.bit_or("bits").alias("bits"))
    )
    bitset = words.agg(
        F.sort_array(F.collect_list(F.struct("at", "bits")))["bits"]
    ).scalar()

    cast_cols = (
        as_column(column).cast(field.dataType)
        for column, field in zip(probe_cols, keys.schema, strict=True)
    )
    word_index, mask = _word_index_and_mask(F.xxhash64(*cast_cols), n_words)
    return F.bitwise_not(bitset[word_index]).bitwiseAND(mask) == 0


def _word_index_and_mask(digest: Column, n_words: int) -> tuple[Column, Column]:
    """Derive a word index and a bit mask from non-overlapping bits of the hash."""
    bit_positions = (
        F.shiftright(digest, 6 * i).bitwiseAND(63).cast("int")
        for i in range(NUM_HASH_BITS)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    word_index = F.shiftrightunsigned(digest, 6 * NUM_HASH_BITS) % n_words
    return word_index.cast("int"), reduce(
        lambda acc, mask: acc.bitwiseOR(mask), bit_masks
    )

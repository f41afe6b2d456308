"""Word shingling for near-duplicate detection: sketches, prefix filtering and exact Jaccard."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql import functions as F

from capweave.functions.columns import ColumnOrName
from capweave.llm.batches import apply_in_slices, list_array, struct_array
from capweave.llm.setsketch import REGISTER_TYPE, SketchPairs, sketch_sets
from capweave.llm.words import first_occurrence_mask, hash_ngrams, split_words

_BAND_HIT_RATE = 0.25
_MAX_BAND_WIDTH = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Criteria for treating two texts as near-duplicates.

    Text is ASCII-lowercased and split on ASCII whitespace. Its shingle set contains the distinct
    n-grams of ``shingle_words`` words, or the whole word sequence if the text is shorter. Two texts
    are near-duplicates if their Jaccard similarity is at least ``threshold``. ``miss_rate`` is the
    false negative rate of the sketches exactly at the threshold; it falls steeply above it.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"out of range: {self}")

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as a numerator and a denominator, so that comparisons are exact."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    @property
    def band_width(self) -> int:
        """Registers per LSH band: the most that meet the target collision rate at the threshold."""
        widths = (
            n
            for n in range(1, _MAX_BAND_WIDTH + 1)
            if self.threshold**n >= _BAND_HIT_RATE
        )
        return max(widths, default=1)

    @property
    def bands(self) -> int:
        """The number of LSH bands needed to stay within ``miss_rate``."""
        band_miss_rate = max(1.0 - self.threshold**self.band_width, self.miss_rate)
        return math.ceil(math.log(self.miss_rate) / math.log(band_miss_rate))

    def sketch(self, text: ColumnOrName) -> Column:
        """Return a struct of the shingle set's exact ``size`` and its sketch ``registers``."""

        def sketch_batch(texts: pa.Array) -> pa.Array:
            hashes, text_ids = self._shingles(texts)
            registers = sketch_sets(
                hashes, text_ids, len(texts), self.bands * self.band_width
            )
            return struct_array(
                size=np.bincount(text_ids, minlength=len(texts)),
                registers=pa.array([row.tobytes() for row in registers], pa.binary()),
            )

        return apply_in_slices(sketch_batch, "size bigint, registers binary", text)

    def buckets(self, registers: str) -> Column:
        """Return an array of LSH bucket hashes, one per band of registers."""
        band_bytes = self.band_width * REGISTER_TYPE.itemsize
        band_exprs = (
            f"xxhash64({band}, substring({registers}, {band * band_bytes + 1}, {band_bytes}))"
            for band in range(self.bands)
        )
        return F.expr(f"array({', '.join(band_exprs)})")

    def sizes_allow(self, left_size: Column, right_size: Column) -> Column:
        """Return false if the set sizes alone rule out a near-duplicate."""
        numerator, denominator = self.ratio
        smaller = F.least(left_size, right_size)
        larger = F.greatest(left_size, right_size)
        return smaller * denominator >= larger * numerator

    def sketches_allow(
        self, left: str, right: str, left_size: str, right_size: str
    ) -> Column:
        """Return false if the joint likelihood of two sketches rules out a near-duplicate."""

        def check_candidates(*columns: pa.Array) -> pa.Array:
            registers = [
                np.frombuffer(b"".join(col.to_pylist()), REGISTER_TYPE).reshape(
                    len(col), -1
                )
                for col in columns[:2]
            ]
            pairs = SketchPairs(
                *registers, *(sizes.to_numpy() for sizes in columns[2:])
            )
            return pa.array(pairs.may_reach(self.threshold, self.miss_rate))

        return apply_in_slices(
            check_candidates, "boolean", left, right, left_size, right_size
        )

    def texts_linked(self, left: str, right: str) -> Column:
        """Check whether two texts are near-duplicates using their full, unhashed shingle sets."""
        numerator, denominator = self.ratio

        def is_near_duplicate(left_text: bytes, right_text: bytes) -> bool:
            left_set = self._exact_set(left_text)
            right_set = self._exact_set(right_text)
            overlap = len(left_set & right_set)
            return (
                overlap * denominator
                >= (len(left_set) + len(right_set) - overlap) * numerator
            )

        def verify_pairs(*columns: pa.Array) -> pa.Array:
            texts = (col.cast(pa.binary()).to_pylist() for col in columns)
            return pa.array(map(is_near_duplicate, *texts), pa.bool_())

        return apply_in_slices(verify_pairs, "boolean", left, right)

    def hashes(self, text: str) -> Column:
        """Return an array with the hash of each distinct shingle."""

        def hash_batch(texts: pa.Array) -> pa.Array:
            shingles, text_ids = self._shingles(texts)
            return list_array(
                shingles.view(np.int64), np.bincount(text_ids, minlength=len(texts))
            )

        return apply_in_slices(hash_batch, "array<bigint>", text)

    def rarest_hashes(self, text: str, counts: Broadcast[pa.Table]) -> Column:
        """Return the shingle hashes used for prefix filtering, rarest first.

        The prefix is long enough to overlap with the prefix of any near-duplicate. ``counts`` has
        ``shingle`` and ``count`` columns; missing shingles are assumed to be unique. Inaccurate
        counts hurt performance but not recall, because the guarantee holds for any fixed ordering.
        """
        numerator, denominator = self.ratio

        def select_prefixes(texts: pa.Array) -> pa.Array:
            shingles, text_ids = self._shingles(texts)
            shingles = shingles.view(np.int64)
            sizes = np.bincount(text_ids, minlength=len(texts))
            frequency = counts.value["count"].take(
                pc.index_in(shingles, counts.value["shingle"])
            )
            order = np.lexsort((shingles, frequency.fill_null(1).to_numpy(), text_ids))
            prefix_lengths = np.minimum(
                sizes, sizes * (denominator - numerator) // denominator + 1
            )
            ranks = np.arange(len(text_ids)) - (np.cumsum(sizes) - sizes)[text_ids]
            return list_array(
                shingles[order][ranks < prefix_lengths[text_ids]], prefix_lengths
            )

        return apply_in_slices(select_prefixes, "array<bigint>", text)

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(pc.ascii_lower(texts)).padded(self.shingle_words)
        starts, shingle_ids = words.runs(self.shingle_words)
        starts = starts[first_occurrence_mask(shingle_ids)]
        return (
            hash_ngrams(words.hashes(), starts, self.shingle_words),
            words.owners[starts],
        )

    def _exact_set(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(zip(*(words[offset:] for offset in range(self.shingle_words)))) or {
            tuple(words)
        }

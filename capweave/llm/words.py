"""Vectorized tokenization of text batches into flat arrays of words, lines and n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from capweave.functions.columns import ColumnOrName

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def word_count(text: ColumnOrName) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom bijection on 64-bit integers."""
    mixed = (values ^ (values >> np.uint64(30))) * _MIX_FIRST
    mixed = (mixed ^ (mixed >> np.uint64(27))) * _MIX_SECOND
    return mixed ^ (mixed >> np.uint64(31))


def find_ngram_starts(text_ids: np.ndarray, length: int) -> np.ndarray:
    """Return the start index of each n-gram of ``length`` tokens that lies within one text."""
    end_text_ids = text_ids[length - 1 :]
    return np.flatnonzero(text_ids[: len(end_text_ids)] == end_text_ids)


def hash_ngrams(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Combine ``length`` consecutive token hashes into one hash per n-gram."""
    combined = hashes[starts]
    for offset in range(1, length):
        combined = mix64(combined) + hashes[starts + offset]
    return combined


@dataclass(frozen=True)
class TokenBatch:
    """Dictionary-encoded tokens (words or lines) for a batch of texts, in their original order.

    Token ``i`` is ``vocabulary[codes[i]]`` and belongs to text ``owners[i]``.
    """

    codes: np.ndarray
    owners: np.ndarray
    vocabulary: pa.Array
    n_texts: int

    def per_text(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Sum the integer token ``weights`` for each text, or count tokens if none are given."""
        return np.bincount(self.owners, weights, self.n_texts).astype(np.int64)

    def lookup(self, vocab_values: pa.Array) -> np.ndarray:
        """Map each token to the value computed for its vocabulary entry."""
        return vocab_values.to_numpy(zero_copy_only=False)[self.codes]

    def hashes(self) -> np.ndarray:
        """Return a hash of each token that is stable across batches and processes."""
        entries = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, entries), np.uint64)[
            self.codes
        ]

    def padded(self, length: int) -> TokenBatch:
        """Pad texts to at least ``length`` with empty tokens, skipping texts with no tokens."""
        counts = self.per_text()
        pad_counts = np.where(counts > 0, np.maximum(length - counts, 0), 0)
        text_ids = np.repeat(np.arange(self.n_texts), pad_counts)
        ends = np.cumsum(counts)[text_ids]
        vocabulary = pa.concat_arrays(
            [self.vocabulary, pa.array([""], self.vocabulary.type)]
        )
        codes = np.insert(self.codes, ends, len(self.vocabulary))
        return TokenBatch(
            codes, np.insert(self.owners, ends, text_ids), vocabulary, self.n_texts
        )

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and id of every n-gram of ``length`` tokens.

        Equal n-grams within a text share an id. Ids are assigned in order of first occurrence
        rather than hashed, so they cannot collide.
        """
        starts = find_ngram_starts(self.owners, length)
        keys = self.owners[starts]
        key_bound = self.n_texts
        base = len(self.vocabulary)
        for offset in range(length):
            if key_bound * base >= 2**63:
                keys, key_bound = _dictionary_encode(keys), len(keys)
            keys = keys * base + self.codes[starts + offset]
            key_bound = key_bound * base
        return starts, _dictionary_encode(keys)


def first_occurrence_mask(ids: np.ndarray) -> np.ndarray:
    """Flag the first occurrence of each id. Ids must be assigned in order of first occurrence."""
    return np.diff(np.maximum.accumulate(ids), prepend=-1) > 0


def split_words(texts: pa.Array) -> TokenBatch:
    """Split each text into words on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    return _build_token_batch(tokens, pc.greater(pc.binary_length(tokens.flatten()), 0))


def split_lines(texts: pa.Array) -> TokenBatch:
    """Split each text into non-blank lines, using only line feeds as separators."""
    lines = pc.split_pattern(texts, "\n")
    return _build_token_batch(
        lines, pc.match_substring_regex(lines.flatten(), WORD_PATTERN)
    )


def _build_token_batch(tokens: pa.ListArray, keep_mask: pa.Array) -> TokenBatch:
    encoded = tokens.flatten().filter(keep_mask).dictionary_encode()
    text_ids = pc.list_parent_indices(tokens).filter(keep_mask).to_numpy()
    return TokenBatch(
        encoded.indices.to_numpy(), text_ids, encoded.dictionary, len(tokens)
    )


def _dictionary_encode(keys: np.ndarray) -> np.ndarray:
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)

"""Byte-pair encoding and decoding with a vocabulary in the ``tokenizer.json`` format.

Merges use a priority queue ordered by rank over a doubly linked list of symbols, so a word of n
characters takes O(n log n) time. The configured normalizer and pre-tokenizer are run by the
``tokenizers`` package, because their output depends on its Unicode tables.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import struct
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, decoders, normalizers, pre_tokenizers

from capweave.llm.batches import (
    apply_in_slices,
    list_array,
    broadcast_model,
    struct_array,
    sanitize_text,
    with_struct_fields,
)

ID_TYPE = np.dtype("<u4")
CACHE_BYTES = 48 << 20
MAX_CACHED_CHUNK_LENGTH = 48
# Python's memory overhead per cache entry, excluding its characters and token ids.
_ENTRY_BYTES = 130

# The Latin, Greek and Cyrillic letters.
COMMON_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))

_PROBE_TEXT = "One  two,\n\nthree's 45.\n six\t\xc9 \u0301seven McNine,ten "

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")

Merges = Mapping[tuple[int, int], tuple[int, int]]


def merge_symbols(symbols: list[int], merges: Merges) -> list[int]:
    """Merge adjacent symbols, lowest rank first and leftmost on ties, until no merge applies.

    ``merges`` maps a pair to its rank and merged id. The heap uses lazy deletion: entries
    invalidated by a merge stay in place and are skipped when popped.
    """
    end = len(symbols)
    ids: list[int | None] = [*symbols, None]
    next_pos = list(range(1, end + 2))
    prev_pos = list(range(-1, end))
    heap = [
        (merge, i)
        for i in range(end - 1)
        if (merge := merges.get((ids[i], ids[i + 1])))
    ]
    heapq.heapify(heap)
    while heap:
        merge, left = heapq.heappop(heap)
        right = next_pos[left]
        if merges.get((ids[left], ids[right])) != merge:
            continue
        ids[left], ids[right] = merge[1], None
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left
        for i in (prev_pos[left], left):
            if i >= 0 and (merge := merges.get((ids[i], ids[next_pos[i]]))):
                heapq.heappush(heap, (merge, i))
    return [symbol for symbol in ids if symbol is not None]


@dataclass
class WordSplitter:
    """Splits text into chunks at word boundaries, and chunks into normalized words.

    Most chunks are a space followed by common letters. These take a fast path through a translation
    table derived from the normalizer and pre-tokenizer, which are slow and only run on the rest.
    """

    normalizer: normalizers.Normalizer | None
    pre_tokenizer: pre_tokenizers.PreTokenizer

    def __post_init__(self) -> None:
        letters = [
            char for char in COMMON_LETTERS if len(self._by_the_file(f"a{char}a")) == 1
        ]
        self._spelling = {ord(char): self._by_the_file(char)[0] for char in letters}
        self._spelling[ord(" ")] = self._by_the_file(" a")[0][:-1]
        self._plain = re.compile(f" ?[{''.join(letters)}]+")
        self.chunks = re.compile(
            rf"{self._plain.pattern}(?![^ \n.,])|\n(?=\S)|.+?(?=[ \n]\S|\Z)", re.DOTALL
        )
        words = [
            word
            for chunk in self.chunks.findall(_PROBE_TEXT)
            for word in self.words(chunk)
        ]
        if words != self._by_the_file(_PROBE_TEXT):
            raise ValueError(
                "only tokenizers that split words at spaces and stops are supported"
            )

    def words(self, chunk: str) -> list[str]:
        """Split a chunk into normalized words. Merges never cross word boundaries."""
        if self._plain.fullmatch(chunk):
            return [chunk.translate(self._spelling)]
        return self._by_the_file(chunk)

    def _by_the_file(self, text: str) -> list[str]:
        normalized = self.normalizer.normalize_str(text) if self.normalizer else text
        return [
            word for word, _ in self.pre_tokenizer.pre_tokenize_str(normalized) if word
        ]


class _ChunkCache(dict):
    """Cache of token ids for short chunks, limited to about ``CACHE_BYTES``.

    It is cleared once cacheable misses exceed ten times that size, so it adapts to the input.
    """

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        self._encode, self._offered = encode, 0

    def __missing__(self, chunk: str) -> bytes:
        packed = self._encode(chunk)
        if len(chunk) <= MAX_CACHED_CHUNK_LENGTH:
            self._offered += _ENTRY_BYTES + len(chunk) + len(packed)
            if self._offered <= CACHE_BYTES:
                self[chunk] = packed
            elif self._offered > 10 * CACHE_BYTES:
                self.clear()
                self._offered = 0
        return packed


@dataclass
class BpeCodec:
    """A BPE encoder and decoder. Added tokens are matched anywhere in the text."""

    vocabulary: dict[str, int]
    merges: Merges
    added_tokens: dict[str, int]
    word_end: str
    splitter: WordSplitter
    decoder: decoders.Decoder | None

    def __post_init__(self) -> None:
        id_to_token = {
            id_: token for token, id_ in (self.vocabulary | self.added_tokens).items()
        }
        self._spellings = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.string()
        )
        longest_first = sorted(self.added_tokens, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Avoid a cache-codec reference cycle, which would keep both alive in a worker after the job.
        encoder_args = self.splitter, self.vocabulary, self.merges, self.word_end
        self._cache = _ChunkCache(partial(_encode_chunk, *encoder_args))

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> BpeCodec:
        """Load a tokenizer file by path, or by name from ``folder`` (default: ``$TOKENIZER_DIR``).

        Truncation, padding and post-processing are ignored. Any other unsupported feature raises
        ``ValueError``.
        """
        path = os.path.join(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        with open(path, encoding="utf-8") as file:
            content = file.read()
        config = json.loads(content)
        tokenizer = Tokenizer.from_str(content)
        _require_supported(config, name)
        model = config["model"]
        vocabulary = config["model"]["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            vocabulary,
            {
                (vocabulary[left], vocabulary[right]): (rank, vocabulary[left + right])
                for rank, (left, right) in enumerate(pairs)
            },
            {token["content"]: token["id"] for token in config["added_tokens"]},
            model.get("end_of_word_suffix") or "",
            WordSplitter(tokenizer.normalizer, tokenizer.pre_tokenizer),
            tokenizer.decoder,
        )

    def encode(self, text: str) -> bytes:
        """Encode text to token ids, packed as little-endian unsigned 32-bit integers."""
        packed: list[bytes] = []
        for position, part in enumerate(self._added.split(text)):
            if position % 2:
                packed.append(struct.pack("<I", self.added_tokens[part]))
            else:
                packed += map(
                    self._cache.__getitem__, self.splitter.chunks.findall(part)
                )
        return b"".join(packed)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to a string, skipping null and unknown ids.

        Tokens are joined by the configured decoder, or with spaces if there is none.
        """
        flat_ids = ids.flatten().cast(pa.int64())
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._spellings))
        )
        flat_tokens = self._spellings.take(pc.if_else(in_range, flat_ids, None))
        row_indices = (
            pc.list_parent_indices(ids).filter(flat_tokens.is_valid()).to_numpy()
        )
        tokens = list_array(
            flat_tokens.drop_null(), np.bincount(row_indices, minlength=len(ids))
        )
        if self.decoder is None:
            return pc.binary_join(tokens, " ")
        return pa.array(map(self.decoder.decode, tokens.to_pylist()), pa.string())


def with_token_ids(
    docs: DataFrame,
    codec: BpeCodec,
    text_col: str = "text",
    output_col: str = "token_ids",
    packed: bool = False,
) -> DataFrame:
    """Tokenize each text without truncation, adding or replacing ``output_col`` with its token ids.

    The ids are an integer array or, if ``packed``, bytes in the training shard format:
    little-endian unsigned 32-bit integers. Null and empty texts have no tokens. No special tokens
    are added and there is no shuffle. All rows are preserved, including duplicates, and empty input
    gives empty output.
    """
    codec_bc = broadcast_model(docs.sparkSession, codec)

    def encode(texts: pa.Array) -> pa.Array:
        encoded = pa.array(map(codec_bc.value.encode, texts.to_pylist()), pa.binary())
        return encoded if packed else _unpack_token_ids(encoded)

    return_type = "binary" if packed else "array<int>"
    return docs.withColumn(
        output_col, apply_in_slices(encode, return_type, sanitize_text(text_col))
    )


def with_decoded_text(
    docs: DataFrame,
    codec: BpeCodec,
    token_ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add the text decoded from packed or unpacked token ids. Null decodes to an empty string."""
    codec_bc = broadcast_model(docs.sparkSession, codec)

    def decode(ids: pa.Array) -> pa.Array:
        return codec_bc.value.decode(
            ids if pa.types.is_list(ids.type) else _unpack_token_ids(ids)
        )

    return docs.withColumn(output_col, apply_in_slices(decode, "string", token_ids_col))


def with_round_trip(
    docs: DataFrame, codec: BpeCodec, text_col: str = "text", packed: bool = False
) -> DataFrame:
    """Add ``token_ids`` (as in ``with_token_ids``), ``n_tokens`` and the ``decoded`` text.

    Existing columns with those names are replaced. Encoding and decoding share one Python process
    per task. Run separately, each needs its own process and copy of the vocabulary.
    """
    codec_bc = broadcast_model(docs.sparkSession, codec)

    def round_trip(texts: pa.Array) -> pa.Array:
        encoded = pa.array(map(codec_bc.value.encode, texts.to_pylist()), pa.binary())
        ids = _unpack_token_ids(encoded)
        return struct_array(
            token_ids=encoded if packed else ids,
            n_tokens=pc.list_value_length(ids).cast(pa.int64()),
            decoded=codec_bc.value.decode(ids),
        )

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens bigint, decoded string"
    return with_struct_fields(
        docs, apply_in_slices(round_trip, schema, sanitize_text(text_col))
    )


def _encode_chunk(
    splitter: WordSplitter,
    vocabulary: dict[str, int],
    merges: Merges,
    word_end: str,
    chunk: str,
) -> bytes:
    ids = []
    for word in splitter.words(chunk):
        symbols = map(vocabulary.get, (*word[:-1], word[-1] + word_end))
        ids += merge_symbols(
            [symbol for symbol in symbols if symbol is not None], merges
        )
    return struct.pack(f"<{len(ids)}I", *ids)


def _unpack_token_ids(packed: pa.Array) -> pa.ListArray:
    rows = packed.fill_null(b"")
    ids = np.frombuffer(b"".join(rows.to_pylist()), ID_TYPE).astype(np.int32)
    return list_array(ids, pc.binary_length(rows).to_numpy() // ID_TYPE.itemsize)


def _require_supported(config: dict, name: str) -> None:
    model = config["model"]
    added = config["added_tokens"]
    if model.get("type") != "BPE" or config["pre_tokenizer"] is None:
        raise ValueError(f"{name} is not a BPE vocabulary with a word splitter")
    token_options = (
        *_UNSUPPORTED_TOKEN_OPTIONS,
        *["normalized"] * bool(config["normalizer"]),
    )
    unsupported = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    unsupported += [
        option for option in token_options if any(token[option] for token in added)
    ]
    if unsupported:
        raise ValueError(
            f"{name} needs options that are not supported: {', '.join(unsupported)}"
        )

"""Exact full-text counts and the ratio features used to train quality models."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from capweave.llm.words import (
    TokenBatch,
    first_occurrence_mask,
    split_lines,
    split_words,
)

SYMBOLS = "#*$%&|<>"
PROSE_PUNCTUATION = ".,;:?\"'()"
REPEAT_WINDOW = 3
LONG_WORD_LENGTH = 20
SHORT_LINE_LENGTH = 30

# Disjoint ASCII character classes, each with its own count.
CHARACTER_CLASSES = {
    "n_symbols": SYMBOLS,
    "n_capitals": string.ascii_uppercase,
    "n_small_letters": string.ascii_lowercase,
    "n_digits": string.digits,
    "n_stops": ".",
    "n_pauses": ",;:",
    "n_exclamations": "!?",
    "n_brackets": "()[]{}",
}

# The (numerator, denominator) counts of each ratio feature.
RATIOS = (
    ("n_prose_words", "n_words"),
    ("word_chars", "n_words"),
    ("word_chars", "n_chars"),
    ("n_bytes", "n_chars"),
    ("n_words", "n_lines"),
    ("n_distinct_words", "n_words"),
    ("n_commonest_word", "n_words"),
    ("n_doubled_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_alphabetic_words", "n_words"),
    ("n_upper_words", "n_words"),
    ("n_long_words", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_short_lines", "n_lines"),
    ("n_closed_lines", "n_lines"),
    *((name, "word_chars") for name in CHARACTER_CLASSES),
)
FEATURES = ("n_words", "n_lines", *(f"{num}/{denom}" for num, denom in RATIOS))


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return count arrays keyed by name, each with one entry per text.

    ``word_chars`` counts code points in words. ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line. ``n_repeat_words`` counts words covered by a trigram that occurs more
    than once in the text.
    """
    return {
        "n_chars": pc.utf8_length(texts).to_numpy().astype(np.int64),
        **_compute_word_counts(split_words(texts)),
        **_compute_line_counts(split_lines(texts)),
        **_compute_character_counts(texts),
    }


def build_feature_matrix(texts: pa.Array) -> np.ndarray:
    """Build one row of ``FEATURES`` per text. A ratio with a zero denominator is 0."""
    counts = compute_text_counts(texts)
    ratios = [counts[num] / np.maximum(counts[denom], 1) for num, denom in RATIOS]
    return np.column_stack([counts["n_words"], counts["n_lines"], *ratios])


def _compute_word_counts(words: TokenBatch) -> dict[str, np.ndarray]:
    lengths = words.lookup(pc.utf8_length(words.vocabulary))
    _, word_ids = words.runs(1)
    is_first = first_occurrence_mask(word_ids)
    max_frequency = np.zeros(words.n_texts, np.int64)
    np.maximum.at(max_frequency, words.owners[is_first], np.bincount(word_ids))
    equals_previous = np.diff(word_ids, prepend=-1) == 0
    return {
        "n_words": words.per_text(),
        "n_prose_words": words.per_text(
            words.lookup(_is_prose_word(words.vocabulary)) & ~equals_previous
        ),
        "word_chars": words.per_text(lengths),
        "n_distinct_words": words.per_text(is_first),
        "n_commonest_word": max_frequency,
        "n_doubled_words": words.per_text(equals_previous),
        "n_repeat_words": words.per_text(_is_in_repeated_ngram(words)),
        "n_alphabetic_words": words.per_text(
            words.lookup(pc.utf8_is_alpha(words.vocabulary))
        ),
        "n_upper_words": words.per_text(
            words.lookup(pc.utf8_is_upper(words.vocabulary))
        ),
        "n_long_words": words.per_text(lengths > LONG_WORD_LENGTH),
    }


def _is_prose_word(words: pa.Array) -> pa.Array:
    """Flag alphabetic words after trimming prose punctuation, excluding multi-letter all-caps."""
    trimmed = pc.utf8_trim(words, PROSE_PUNCTUATION)
    is_all_caps = pc.and_(
        pc.utf8_is_upper(trimmed), pc.greater(pc.utf8_length(trimmed), 1)
    )
    return pc.and_not(pc.utf8_is_alpha(trimmed), is_all_caps)


def _is_in_repeated_ngram(words: TokenBatch) -> np.ndarray:
    starts, ngram_ids = words.runs(REPEAT_WINDOW)
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_covered = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return is_covered


def _compute_line_counts(lines: TokenBatch) -> dict[str, np.ndarray]:
    last_chars = pc.utf8_slice_codeunits(
        pc.ascii_rtrim_whitespace(lines.vocabulary), -1
    )
    lengths = lines.lookup(pc.utf8_length(lines.vocabulary))
    has_terminal_punctuation = pc.is_in(
        last_chars, pa.array(list('.!?"'), last_chars.type)
    )
    return {
        "n_lines": lines.per_text(),
        "n_dup_lines": lines.per_text(~first_occurrence_mask(lines.runs(1)[1])),
        "n_short_lines": lines.per_text(lengths < SHORT_LINE_LENGTH),
        "n_closed_lines": lines.per_text(lines.lookup(has_terminal_punctuation)),
    }


def _compute_character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    histograms = np.zeros((len(texts), 256), np.int64)
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        histograms[row] = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    class_counts = {
        name: histograms[:, list(chars.encode())].sum(axis=1)
        for name, chars in CHARACTER_CLASSES.items()
    }
    return {"n_bytes": histograms.sum(axis=1), **class_counts}

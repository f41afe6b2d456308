"""Quality filter with fixed thresholds on length, repetition and model probability."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from capweave.llm.batches import (
    apply_in_slices,
    broadcast_model,
    struct_array,
    sanitize_text,
    with_struct_fields,
)
from capweave.llm.ngram_model import NgramModel
from capweave.llm.text_statistics import compute_text_counts

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VERDICT_COLUMN_TYPES = {
    "base_failed": "boolean",
    "kept": "boolean",
    "probability": "double",
}


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. All bounds are inclusive."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


def with_quality_verdict(
    docs: DataFrame,
    model: NgramModel,
    rules: QualityRules = QualityRules(),
    text: str = "text",
) -> DataFrame:
    """Add ``COUNT_COLUMNS`` (over the full text), ``base_failed``, ``kept`` and ``probability``.

    ``base_failed`` flags texts that are too short or too repetitive. The rest are marked ``kept``
    if the model's calibrated probability meets the threshold. Null texts have no words and fail.
    Existing columns with these names are overwritten, and no shuffle is needed. All rows are
    preserved, including duplicates, and empty input gives empty output.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def evaluate_batch(texts: pa.Array) -> pa.Array:
        counts = compute_text_counts(texts)
        probability = model_broadcast.value.probabilities(texts)
        is_repetitive = (
            100 * counts["n_repeat_words"]
            > rules.max_repeat_percent * counts["n_words"]
        )
        failed = (counts["n_words"] < rules.min_words) | is_repetitive
        return struct_array(
            **{name: counts[name] for name in COUNT_COLUMNS},
            base_failed=failed,
            kept=~failed & (probability >= rules.min_probability),
            probability=probability,
        )

    fields = dict.fromkeys(COUNT_COLUMNS, "bigint") | VERDICT_COLUMN_TYPES
    schema = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    return with_struct_fields(
        docs, apply_in_slices(evaluate_batch, schema, sanitize_text(text))
    )

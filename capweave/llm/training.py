"""Shared training utilities: bounded sampling of labelled rows and the sigmoid function."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capweave.llm.batches import sanitize_text


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 * (1.0 + np.tanh(0.5 * logits))


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows deterministically by hashing ``key``.

    Rows are prefiltered by hash, so the size of the sort does not grow with the input.
    """
    key_hash = F.xxhash64(key)
    fraction = min(1.0, 1.25 * max_rows / max(df.count(), 1))
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash)
        .limit(max_rows)
    )


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_rows: int,
    doc_id: str,
    text: str,
) -> DataFrame:
    """Return the full ``text`` and the ``label`` of up to ``max_rows`` labelled documents.

    Labels other than 0 and 1, null ids and documents with conflicting labels are dropped. Duplicate
    ids resolve to the lexicographically greatest text.
    """
    id_labels = labels.select(
        F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")
    )
    consistent_labels = (
        id_labels.filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
    )
    sample = F.broadcast(bounded_sample(consistent_labels, "id", max_rows))
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(
        sample, "id"
    )
    return (
        texts.groupBy("id", "label")
        .agg(sanitize_text(F.max("text")).alias("text"))
        .drop("id")
    )

"""Pseudonymise a corpus by assigning each PII entity a unique surrogate and replacing its mentions."""

from __future__ import annotations

from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capweave.functions.bloom import might_match
from capweave.llm.batches import (
    apply_in_slices,
    temp_column_name,
    struct_array,
    sanitize_text,
)
from capweave.llm.pii.entities import PREFILTER_PATTERN, find_mentions, extract_entities
from capweave.llm.pii.surrogates import (
    build_surrogate_email,
    generate_surrogate,
    match_format,
)
from capweave.operators.joins import union_by_name
from capweave.sources.scratch import materialize, release, scratch_scope

MAX_ATTEMPTS = 60
# A word is a proper noun if more than this many texts start a name with it per lowercase occurrence.
MIN_NAME_TO_LOWERCASE_RATIO = 4
# Matches a standalone lowercase word, excluding parts of email addresses and URLs.
LOWERCASE_WORD_PATTERN = r"(?<!\S)\p{Ll}++(?=[.,;:!?)]?(?:\s|\z))"

_EXTRACTION_SCHEMA = "entities array<struct<kind string, value string, gender string>>, openers array<string>"
_ENTITIES_ARROW_TYPE = pa.list_(
    pa.struct(dict.fromkeys(("kind", "value", "gender"), pa.string()))
)


def replace_personal_data(docs: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """Replace names; street, email and network addresses; and phone, card, account and ID numbers.

    Each entity maps to one unique surrogate across all texts, regardless of formatting. Adds or
    overwrites ``n_replaced``. Every input row is returned exactly once, including duplicates, and
    empty input gives empty output. Null texts and texts with no PII candidates pass through
    unchanged without a shuffle. No PII is left in scratch storage.
    """
    row_id_col, extracted_col, mapping_col, proper_nouns_col, result_col = (
        temp_column_name() for _ in range(5)
    )
    extraction = apply_in_slices(_find, _EXTRACTION_SCHEMA, sanitize_text(text))
    with scratch_scope() as retain:
        pii_docs = docs.withColumns(
            {extracted_col: extraction, row_id_col: F.monotonically_increasing_id()}
        )
        pii_docs = materialize(pii_docs.filter(F.size(f"{extracted_col}.entities") > 0))

        mentions = pii_docs.select(row_id_col, F.inline(f"{extracted_col}.entities"))
        surrogates = mentions.join(assign_surrogates(mentions, key), ["kind", "value"])
        mapping_agg = F.collect_list(F.struct("kind", "value", "surrogate")).alias(
            mapping_col
        )
        candidate_words = pii_docs.select(
            row_id_col, F.explode(f"{extracted_col}.openers").alias("word")
        )
        proper_nouns = candidate_words.join(
            _find_proper_nouns(candidate_words, docs, text), "word"
        )
        rewrite_args = (
            partial(_rewrite_batch, key),
            "text string, n bigint",
            sanitize_text(text),
            mapping_col,
            proper_nouns_col,
        )
        rewritten_docs = retain(
            materialize(
                pii_docs.join(
                    surrogates.groupBy(row_id_col).agg(mapping_agg), row_id_col
                )
                .join(
                    proper_nouns.groupBy(row_id_col).agg(
                        F.collect_list("word").alias(proper_nouns_col)
                    ),
                    row_id_col,
                    "left",
                )
                .withColumn(result_col, apply_in_slices(*rewrite_args))
                .withColumns(
                    {
                        text: F.col(result_col)["text"],
                        "n_replaced": F.col(result_col)["n"],
                    }
                )
                .drop(
                    row_id_col, extracted_col, mapping_col, proper_nouns_col, result_col
                )
            )
        )
    clean_docs = docs.filter(F.size(extraction["entities"]) == 0)
    return clean_docs.withColumn("n_replaced", F.lit(0).cast("long")).union(
        rewritten_docs
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign a ``surrogate`` to each distinct (``kind``, ``value``), using its most frequent ``gender``.

    A candidate collides if it equals a real value in the corpus or another entity's surrogate.
    Ties go to the smallest value and unassigned entities are retried, so the result is independent
    of row order. Known given names are permuted within their lists instead.
    """
    gender_mode = F.mode("gender", deterministic=True).alias("gender")
    distinct_entities = pending = materialize(
        entities.groupBy("kind", "value").agg(gender_mode)
    )
    assignments: list[DataFrame] = []
    for attempt in range(MAX_ATTEMPTS):
        candidate = apply_in_slices(
            partial(_generate_surrogate_batch, key, attempt),
            "string",
            "kind",
            "value",
            "gender",
        )
        reserved = union_by_name(
            [
                distinct_entities.filter("kind <> 'given_name'").selectExpr(
                    "kind", "value AS surrogate"
                ),
                *(df.select("kind", "surrogate") for df in assignments),
            ]
        )
        available = pending.withColumn("surrogate", candidate).join(
            reserved, ["kind", "surrogate"], "left_anti"
        )
        assigned = materialize(
            available.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        )
        assignments.append(assigned)
        if assigned.count() == pending.count():
            release(distinct_entities, pending)
            return union_by_name(assignments)
        unassigned = materialize(pending.join(assigned, ["kind", "value"], "left_anti"))
        if pending is not distinct_entities:
            release(pending)
        pending = unassigned
    raise RuntimeError(
        f"some entities found no free surrogate in {MAX_ATTEMPTS} attempts"
    )


def _find_proper_nouns(
    candidate_words: DataFrame, docs: DataFrame, text: str
) -> DataFrame:
    """Return each candidate ``word`` that rarely appears in lowercase across the corpus.

    A Bloom filter built from the candidates drops nearly all other words before aggregation.
    """
    name_counts = materialize(
        candidate_words.groupBy("word").agg(F.count("*").alias("names"))
    )
    if not (n_words := name_counts.count()):
        return name_counts
    lowercase_words = F.regexp_extract_all(
        sanitize_text(text), F.lit(LOWERCASE_WORD_PATTERN), 0
    )
    occurrences = docs.select(F.explode_outer(lowercase_words).alias("word"))
    bloom_predicate = might_match(name_counts.select("word"), ["word"], n_words)
    lowercase_counts = occurrences.filter(bloom_predicate).groupBy("word").count()
    is_proper_noun = F.col("names") > MIN_NAME_TO_LOWERCASE_RATIO * F.coalesce(
        "count", F.lit(0)
    )
    return materialize(
        name_counts.join(lowercase_counts, "word", "left")
        .filter(is_proper_noun)
        .select("word")
    )


def _find(texts: pa.Array) -> pa.Array:
    entities = [[] for _ in range(len(texts))]
    candidate_words = [[] for _ in range(len(texts))]
    for i in pc.indices_nonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN)
    ).to_pylist():
        entities[i], candidate_words[i] = extract_entities(texts[i].as_py())
    return struct_array(
        entities=pa.array(entities, _ENTITIES_ARROW_TYPE),
        openers=pa.array(candidate_words, pa.list_(pa.string())),
    )


def _generate_surrogate_batch(key: bytes, attempt: int, *fields: pa.Array) -> pa.Array:
    entities = zip(*(field.to_pylist() for field in fields))
    return pa.array(
        [generate_surrogate(key, *entity, attempt) for entity in entities], pa.string()
    )


def _rewrite_batch(key: bytes, *columns: pa.Array) -> pa.Array:
    rewritten, counts = [], []
    for text, mapping, proper_nouns in zip(*(column.to_pylist() for column in columns)):
        surrogates = {
            (entry["kind"], entry["value"]): entry["surrogate"] for entry in mapping
        }
        mentions = find_mentions(text, set(proper_nouns or ()))
        segments = []
        offset = 0
        for start, end, kind, value, _ in mentions:
            surrogate = (
                build_surrogate_email(key, value, surrogates)
                if kind == "email"
                else surrogates[kind, value]
            )
            segments += [
                text[offset:start],
                match_format(text[start:end], kind, surrogate),
            ]
            offset = end
        rewritten.append("".join([*segments, text[offset:]]))
        counts.append(len(mentions))
    return struct_array(text=rewritten, n=counts)

"""Runnable corpus jobs, each taking a Spark session and a source directory.

The directory contains the tables ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality, toxic), ``pages`` (page_id, url, html), ``embeddings`` (vec_id, embedding) and
``conversations`` (conv_id, turn, role, text). Each job reads only the tables it needs.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capweave.llm import (
    bpe,
    filter_audit,
    quality_rules,
    quality_trees,
    secret_scan,
    toxicity,
    urls,
)
from capweave.llm.batches import limit_arrow_batch_size
from capweave.llm.conversations.repair import repair_conversations, repair_report
from capweave.llm.mixing import mix_sources, cyclic_weights
from capweave.llm.near_duplicates import near_duplicate_groups
from capweave.llm.neighbours import top_k_inner_products
from capweave.llm.ngram_model import train_ngram_model
from capweave.llm.pages.extraction import extract_main_text
from capweave.llm.pii.rewriting import replace_personal_data
from capweave.llm.secret_model import generate_labelled_samples, train_secret_model
from capweave.llm.shingles import SimilarityConfig
from capweave.llm.words import word_count
from capweave.operators.joins import join_null_safe
from capweave.sources import tables
from capweave.sources.scratch import materialize

TOKENIZER = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    (urls.ALLOW, "org/"),
    (urls.BLOCK, "example.org/es/"),
    (urls.BLOCK, "example.org/en/1"),
    (urls.ALLOW, "com/fr/"),
    (urls.BLOCK, "com/de/"),
)
# Maps each label to (number of folds, held-out fold). Folds are assigned by the CRC-32 of doc_id.
HELD_OUT_FOLDS = {"quality": (5, 0), "toxic": (4, 2)}

# Brute-force (all-pairs) DuckDB equivalent of ``near_duplicates``.
NEAR_DUPLICATES_SQL = (
    Path(__file__).with_name("near_duplicates.sql").read_text(encoding="utf-8")
)

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_CONF = "spark.capweave.surrogateSecret"
INSECURE_DEFAULT_KEY = "capweave-trial"


def token_digests(
    spark: SparkSession, source_dir: str, tokenizer: str = TOKENIZER
) -> DataFrame:
    """Encode and decode every document, and report its token count and hashes of both outputs."""
    codec = bpe.BpeCodec.load(tokenizer)
    docs = read_table(spark, source_dir, "documents")
    return bpe.with_round_trip(docs, codec, packed=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(
    spark: SparkSession, source_dir: str, shingle_words: int = 2, threshold: float = 0.8
) -> DataFrame:
    """Group exact and near-duplicate documents, and flag the first in each group."""
    docs = read_table(spark, source_dir, "documents")
    return near_duplicate_groups(docs, SimilarityConfig(shingle_words, threshold))


def surrogate_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the PII in every document with surrogate values."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, get_surrogate_key(spark))


def nearest_embeddings(
    spark: SparkSession, source_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the top-k inner products for each embedding whose id is a multiple of ``query_every``."""
    vectors = read_table(spark, source_dir, "embeddings")
    return top_k_inner_products(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )


def secret_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the credential spans in each document, with counts per known pattern."""
    docs = read_table(spark, source_dir, "documents")
    scanned = secret_scan.with_secret_spans(
        docs, train_secret_model(generate_labelled_samples(docs))
    )

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    known_kinds = secret_scan.KNOWN_PATTERNS
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        F.sha2(secret_scan.format_spans(filter_secrets(*known_kinds)), 256).alias(
            "base_sha256"
        ),
        secret_scan.format_spans(F.col("secrets")).alias("spans"),
        secret_scan.format_spans(F.col("secrets"), "value_start").alias("value_spans"),
    )


def source_mix(
    spark: SparkSession,
    source_dir: str,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    seed: int = 0,
) -> DataFrame:
    """Report the number of words sampled per document, cycling ``weights`` over the sources."""
    docs = read_table(spark, source_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    mix = mix_sources(doc_sizes, cyclic_weights(*weights), "size", seed=seed)
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return join_null_safe(mix.documents, mix.sources, ["source"], "left").select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def url_verdicts(
    spark: SparkSession, source_dir: str, rules: Sequence[tuple[str, str]] = URL_RULES
) -> DataFrame:
    """Allow or block each page by the rule matching its URL, falling back to its URL aliases."""
    pages = read_table(spark, source_dir, "pages")
    verdicts = urls.with_url_verdict(
        pages.select("page_id", "url"),
        urls.build_rule_table(spark, rules),
        urls.extract_url_aliases(pages),
    )
    return verdicts.drop("url")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of every page, removing site boilerplate."""
    extracted = extract_main_text(read_table(spark, source_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decide which documents to keep based on length, lexical diversity and an n-gram model."""
    docs = read_table(spark, source_dir, "documents")
    model = train_ngram_model(docs, _read_training_labels(spark, source_dir, "quality"))
    return quality_rules.with_quality_verdict(docs, model).select(
        "doc_id", *quality_rules.COUNT_COLUMNS, *quality_rules.VERDICT_COLUMN_TYPES
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document with boosted trees, and flag those in the held-out fold."""
    docs = read_table(spark, source_dir, "documents")
    scored = quality_trees.with_quality_score(
        docs, train_quality_forest(spark, source_dir)
    )
    return scored.select(
        "doc_id", _is_held_out("quality").alias("held_out"), "score", "predicted"
    )


def filter_interactions(
    spark: SparkSession, source_dir: str, part: str = "lang"
) -> DataFrame:
    """Report, per language, what five filters remove at each step of all 120 filter orders.

    A to D are ``filter_audit.text_filters``, and E drops exact duplicates. ``good_lost`` and
    ``toxic_lost`` count the removed documents labelled high-quality and toxic, respectively.
    """
    filters = filter_audit.text_filters()
    docs = read_table(spark, source_dir, "documents")
    label_flags = F.expr("max(quality = 1) AS good"), F.expr("max(toxic = 1) AS toxic")
    labels = read_table(spark, source_dir, "labels").groupBy("doc_id").agg(*label_flags)
    masks = filter_audit.failure_masks(docs, list(filters.values()), part)
    metrics = {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")}
    counts = filter_audit.count_masks(
        masks.join(labels, "doc_id", "left"), len(filters), metrics
    )
    return filter_audit.audit_orders(counts, "".join(filters) + "E")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document for toxicity, and flag those in the held-out fold."""
    docs = read_table(spark, source_dir, "documents")
    model = toxicity.train_toxicity_model(
        docs, _read_training_labels(spark, source_dir, "toxic")
    )
    scored = toxicity.with_toxicity(docs, model)
    return scored.select(
        "doc_id", _is_held_out("toxic").alias("held_out"), "score", "predicted"
    )


def repaired_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repair every conversation with the minimum-cost edits that make its roles alternate."""
    repaired = repair_conversations(read_table(spark, source_dir, "conversations"))
    return repaired.select("conv_id", "piece", "turns")


def conversation_faults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each conversation's faults and the edits that would repair it."""
    return repair_report(
        repair_conversations(read_table(spark, source_dir, "conversations"))
    )


JOBS = (
    token_digests,
    near_duplicates,
    surrogate_texts,
    nearest_embeddings,
    secret_report,
    source_mix,
    url_verdicts,
    page_texts,
    quality_verdicts,
    quality_scores,
    filter_interactions,
    toxicity_scores,
    repaired_conversations,
    conversation_faults,
)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read all columns of a corpus table, limiting the session's Arrow batch size for text data."""
    limit_arrow_batch_size(spark)
    return tables.read_table(spark, source_dir, name)


def train_quality_forest(spark: SparkSession, source_dir: str) -> quality_trees.Forest:
    """Train the quality classifier on the labels in ``source_dir``, excluding the held-out fold."""
    docs = read_table(spark, source_dir, "documents")
    return quality_trees.train_quality_forest(
        docs, _read_training_labels(spark, source_dir, "quality")
    )


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the session's secret key for PII surrogates, or warn and use the insecure default."""
    key = spark.conf.get(SURROGATE_KEY_CONF, None)
    if not key:
        logging.getLogger(__name__).warning(
            "%s is not set, so surrogates can be traced back by guessing",
            SURROGATE_KEY_CONF,
        )
    return (key or INSECURE_DEFAULT_KEY).encode()


def _is_held_out(label: str) -> Column:
    n_folds, held_out_fold = HELD_OUT_FOLDS[label]
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(held_out_fold)


def _read_training_labels(
    spark: SparkSession, source_dir: str, label: str
) -> DataFrame:
    return read_table(spark, source_dir, "labels").filter(~_is_held_out(label))

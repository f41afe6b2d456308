"""Convert raw documents to training tokens: filter, deduplicate, anonymise, mix and encode.

Each stage takes a session, the previous stage's output and the source folder. All but the last
preserve their input columns. Every stage accepts an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capweave.functions.columns import alias_columns
from capweave.llm import jobs
from capweave.llm.batches import limit_arrow_batch_size
from capweave.llm.bpe import BpeCodec, with_round_trip
from capweave.llm.mixing import mix_sources, cyclic_weights
from capweave.llm.near_duplicates import drop_near_duplicates
from capweave.llm.pii.rewriting import replace_personal_data
from capweave.llm.quality_trees import filter_by_predicted_quality
from capweave.llm.words import word_count
from capweave.sources.scratch import materialize, release


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``.

    Null text is scored as empty, and duplicate rows get the same result. Columns are unchanged.
    """
    return filter_by_predicted_quality(docs, jobs.train_quality_forest(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% five-word shingle similarity).

    Rows with null text or no words never match and are all kept. Other duplicate rows are
    reduced to one. Columns are unchanged.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def replace_personal_details(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values, and update ``n_chars`` where the text changes.

    All rows are kept, and duplicate rows get the same replacements. Null text stays null. Other
    columns are unchanged.
    """
    limit_arrow_batch_size(spark)
    anonymised_df = replace_personal_data(
        _nest_document(docs, "text"), jobs.get_surrogate_key(spark)
    )
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.when(F.col("n_replaced") > 0, F.length("text"))
        document = document.withField("n_chars", F.coalesce(length, "document.n_chars"))
    return anonymised_df.select(document.alias("document")).select("document.*")


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample each document zero to three times so that sources match their target weights.

    A null source forms its own group, and null text counts as zero words. Duplicate rows are counted
    separately and get the same number of copies. Columns are unchanged.
    """
    weights = cyclic_weights(*jobs.SOURCE_WEIGHTS)
    mix = mix_sources(
        _nest_document(docs, "doc_id", "source"), weights, word_count("document.text")
    )
    return mix.repeated().select("document.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize ``text`` and replace it with ``token_ids``, ``n_tokens`` and ``decoded_sha256``.

    The digest is computed from the decoded ids. Null text produces no tokens. All rows are kept.
    Existing columns with those three names are overwritten, and other columns are unchanged.
    """
    limit_arrow_batch_size(spark)
    encoded_df = with_round_trip(
        _nest_document(docs, "text"), BpeCodec.load(jobs.TOKENIZER)
    )
    digest = F.sha2("decoded", 256)
    new_cols = {
        "token_ids": "token_ids",
        "n_tokens": "n_tokens",
        "decoded_sha256": digest,
    }
    other_cols = (
        name for name in docs.columns if name.lower() not in ("text", *new_cols)
    )
    return encoded_df.select(
        *alias_columns(
            {name: F.col("document")[name] for name in other_cols} | new_cols
        )
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", replace_personal_details),
    ("source_mix", mix_to_target_weights),
    ("bpe_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        output_df = materialize(stage(spark, docs, sf_dir))
        release(docs)
        docs = output_df
    return docs


def _nest_document(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and nest the row in ``document`` to avoid collisions with operator output."""
    return docs.select(*columns, F.struct("*").alias("document"))

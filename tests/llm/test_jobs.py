"""Tests for the corpus jobs and pipeline, using sample tables and edge-case inputs."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter
from itertools import cycle

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from capweave.llm import cli, jobs
from capweave.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_duplicate_groups,
    split_on_whitespace,
)
from tests.support import (
    assert_rows_equal,
    drop_half_of_shuffle_outputs,
    get_physical_plan,
    table,
)

TABLES = ("documents", "labels", "pages", "embeddings", "conversations")
LEADING_COLUMNS = {
    jobs.token_digests: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    jobs.near_duplicates: "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    jobs.surrogate_texts: "doc_id bigint, text string, n_replaced bigint",
    jobs.nearest_embeddings: "query_id bigint, rank int, vec_id bigint, score double",
    jobs.secret_report: (
        "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string,"
        " spans string"
    ),
    jobs.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    jobs.url_verdicts: "page_id bigint, host string, path string, rule string, verdict string",
    jobs.page_texts: "page_id bigint, url string, text string, n_chars bigint",
    jobs.quality_verdicts: (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
        " n_repeat_words bigint, base_failed boolean, kept boolean"
    ),
    jobs.quality_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    jobs.filter_interactions: (
        "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint,"
        " unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"
    ),
    jobs.toxicity_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    jobs.repaired_conversations: (
        "conv_id bigint, piece bigint, turns array<struct<role:string,text:string>>"
    ),
    jobs.conversation_faults: (
        "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint,"
        " illegal bigint, cost bigint, audit string, repaired_sha256 string"
    ),
}


def sample(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def read_column_by_id(data_dir, table_name, column):
    arrow_table = sample(data_dir, table_name)
    return dict(zip(arrow_table.column(0).to_pylist(), arrow_table[column].to_pylist()))


@pytest.fixture(scope="module")
def empty_dir(small_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        pq.write_table(sample(small_dir, name)[:0], data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("job", jobs.JOBS)
def test_job_schema_plan_and_output_on_empty_input(spark, empty_dir, job):
    result_df = job(spark, empty_dir)
    assert ", ".join(map(" ".join, result_df.dtypes)).startswith(LEADING_COLUMNS[job])
    assert not re.search(
        "Cartesian|NestedLoop|BatchEvalPython", get_physical_plan(result_df)
    )
    assert result_df.collect() == []


def test_token_digests(spark, small_dir):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{jobs.TOKENIZER}")
    expected = []
    for doc_id, text in read_column_by_id(small_dir, "documents", "text").items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, False).encode()
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_rows_equal(jobs.token_digests(spark, small_dir), expected)


def test_near_duplicates_match_reference_sql(spark, medium_dir):
    connection = duckdb.connect()
    connection.register("documents", sample(medium_dir, "documents"))
    expected = connection.sql(jobs.NEAR_DUPLICATES_SQL).fetchall()
    assert_rows_equal(jobs.near_duplicates(spark, medium_dir), expected)


def test_secret_report(spark, tmp_path):
    # The token is a dummy value, not a real secret.
    columns = {"doc_id": [1, 2], "text": ['é token = "0123456789abcdef"', None]}
    pq.write_table(pa.table(columns), tmp_path / "documents.parquet")
    spans = ["assign:2:27,hex:11:27", ""]
    value_spans = "assign:11:27,hex:11:27"
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in spans]
    assert_rows_equal(
        jobs.secret_report(spark, str(tmp_path)),
        [
            (1, 1, 0, 1, digests[0], spans[0], value_spans),
            (2, 0, 0, 0, digests[1], "", ""),
        ],
    )


def test_source_mix_meets_independently_computed_targets(spark, medium_dir):
    sources = read_column_by_id(medium_dir, "documents", "source")
    totals = Counter()
    sizes = {
        n: len(split_on_whitespace(text))
        for n, text in read_column_by_id(medium_dir, "documents", "text").items()
    }
    for doc_id, size in sizes.items():
        totals[sources[doc_id]] += size
    weights, capped_sources = dict(zip(sorted(totals), cycle((5, 2, 1)))), set()
    for _ in weights:
        remaining_budget = totals.total() - sum(
            3 * totals[source] for source in capped_sources
        )
        size_per_weight = remaining_budget / sum(
            weights[source] for source in weights.keys() - capped_sources
        )
        capped_sources |= {
            source
            for source in weights
            if size_per_weight * weights[source] > 3 * totals[source]
        }
    targets = {
        source: min(size_per_weight * weights[source], 3 * totals[source])
        for source in weights
    }

    rows = jobs.source_mix(spark, medium_dir).collect()
    expected = [
        (n, sizes[n], totals[sources[n]], float(targets[sources[n]])) for n in sizes
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    assert all(row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in rows)
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_quality_scores_predict_held_out_labels_without_leakage(
    spark, medium_dir, tmp_path
):
    labels = read_column_by_id(medium_dir, "labels", "quality")
    held_out = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    scores = jobs.quality_scores(spark, medium_dir).collect()
    assert {row.doc_id for row in scores if row.held_out} & set(labels) == held_out
    is_correct = [
        row.predicted == labels[row.doc_id] for row in scores if row.doc_id in held_out
    ]
    assert np.mean(is_correct) >= 0.97

    flipped = [label ^ (doc_id in held_out) for doc_id, label in labels.items()]
    pq.write_table(
        pa.table({"doc_id": [*labels], "quality": flipped}), tmp_path / "labels.parquet"
    )
    pq.write_table(sample(medium_dir, "documents"), tmp_path / "documents.parquet")
    assert_rows_equal(jobs.quality_scores(spark, str(tmp_path)), scores)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "job", [jobs.surrogate_texts, jobs.nearest_embeddings, jobs.page_texts]
)
def test_output_is_unchanged_after_partial_shuffle_recomputation(spark, small_dir, job):
    result_df = job(spark, small_dir)
    expected = result_df.collect()
    assert drop_half_of_shuffle_outputs(spark) > 0
    assert_rows_equal(result_df, expected)


def test_pipeline_applies_every_stage(spark, small_dir):
    stage_dfs = [jobs.read_table(spark, small_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], small_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    _, filtered, deduplicated, pseudonymized, mixed, encoded = (
        df.collect() for df in stage_dfs
    )

    labels = read_column_by_id(small_dir, "labels", "quality")
    filtered_ids = {row.doc_id for row in filtered}
    assert (
        np.mean([(doc_id in filtered_ids) == label for doc_id, label in labels.items()])
        >= 0.95
    )
    canonical_ids = {
        row[0]
        for row in brute_force_duplicate_groups([row[:2] for row in filtered], 5)
        if row[3]
    }
    assert (
        sorted(row.doc_id for row in deduplicated)
        == sorted(canonical_ids)
        != sorted(filtered_ids)
    )
    emails = {
        email for row in deduplicated for email in re.findall(r"\S+@\S+", row.text)
    }
    assert emails and not any(
        email in row.text for row in pseudonymized for email in emails
    )
    assert len(pseudonymized) == len(deduplicated) and all(
        row.n_chars == len(row.text) for row in pseudonymized
    )
    assert set(mixed) < set(pseudonymized) and max(Counter(mixed).values()) in (2, 3)
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert_rows_equal(corpus_pipeline.run(spark, small_dir), encoded)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_column_collisions(spark, small_dir, name, stage):
    colliding_columns = (
        "score",
        "kept",
        "n_replaced",
        "copies",
        "drawn_for",
        "document",
        "size",
    )
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    output_columns = ("token_ids", "n_tokens", "decoded_sha256")
    schema += "".join(
        f", {column} string"
        for column in (*colliding_columns, "decoded", *output_columns)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *read_column_by_id(small_dir, "documents", "text").values(),
    ][:30]
    extra_columns = (*colliding_columns, "decoded", *output_columns)
    rows = [
        (n % 20 or None, text, None, None, None, *extra_columns)
        for n, text in enumerate(texts)
    ]
    docs_df = table(spark, schema, rows * 2)

    result_df = stage(spark, docs_df, small_dir)
    result_rows = result_df.collect()
    text_counts = Counter(row[1] for row in result_rows)

    assert {
        tuple(row[column] for column in extra_columns[:-3]) for row in result_rows
    } == {extra_columns[:-3]}
    if name == "bpe_tokens":
        assert result_df.columns[-3:] == list(output_columns) and len(result_rows) == 60
        assert all(row.n_tokens == len(row.token_ids) for row in result_rows)
        assert [row.decoded_sha256 for row in result_rows].count(
            hashlib.sha256().hexdigest()
        ) == 6
        return
    assert result_df.dtypes == docs_df.dtypes and {row[5:] for row in result_rows} == {
        extra_columns
    }
    if name == "quality_classifier":
        assert set(text_counts.values()) == {2} and text_counts[None] == text_counts[""]
    elif name == "near_duplicates":
        assert all(
            count == (1 if split_on_whitespace(text) else 2)
            for text, count in text_counts.items()
        )
        assert text_counts[None] == 2
    elif name == "personal_data":
        assert text_counts.total() == 60 and all(
            text_counts[text] == 2 for text in EDGE_CASE_TEXTS
        )
    else:
        assert all(
            count % 2 == 0 and split_on_whitespace(text)
            for text, count in text_counts.items()
        )


def test_encode_tokens_returns_ids_and_digest_of_decoded_text(spark, small_dir):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{jobs.TOKENIZER}")
    expected = []
    rows = list(
        enumerate(
            [None, "", *read_column_by_id(small_dir, "documents", "text").values()]
        )
    )
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        digest = hashlib.sha256(tokenizer.decode(ids, False).encode()).hexdigest()
        expected.append((doc_id, ids, len(ids), digest))
    docs_df = table(spark, "doc_id bigint, text string", rows)
    assert (
        sorted(corpus_pipeline.encode_tokens(spark, docs_df, small_dir).collect())
        == expected
    )


def test_pipeline_handles_empty_input(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).collect() == []


def test_cli_runs_job_with_settings(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("capweave.cli.create_session", lambda master: spark)
    output_dir = str(tmp_path / "found")
    path_args = ["--source", small_dir, "--output", output_dir]
    cli.main(["run", "nearest_embeddings", *path_args, "--set", "k=2"])
    assert_rows_equal(
        spark.read.parquet(output_dir).select("rank").distinct(), [(1,), (2,)]
    )

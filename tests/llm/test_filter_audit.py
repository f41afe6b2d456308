"""Tests for the filter order audit, checked against a brute-force run of every permutation."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from capweave.llm import filter_audit, jobs
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, split_on_whitespace
from tests.support import assert_rows_equal, get_physical_plan, table


def brute_force_audit(docs, good_ids, toxic_ids):
    def get_failed_filters(doc_id, text):
        words = split_on_whitespace(text)
        same_text_ids = (
            other_id
            for other_id, other_text, _ in docs
            if (other_text or "") == text and other_id is not None
        )
        checks = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": re.search("[#$%&*|]", text),
            "E": doc_id is not None and min(same_text_ids) < doc_id,
        }
        return {filter_id for filter_id, fails in checks.items() if fails}

    expected = []
    for partition in {lang or "" for _, _, lang in docs}:
        partition_docs = [
            (n, get_failed_filters(n, text or ""))
            for n, text, lang in docs
            if (lang or "") == partition
        ]
        rows, shapley = [], Counter()
        for order in map("".join, permutations("ABCDE")):
            remaining, already_removed = partition_docs, []
            for step, filter_id in enumerate(order, 1):
                removed = [doc for doc in remaining if filter_id in doc[1]]
                remaining = [doc for doc in remaining if filter_id not in doc[1]]
                redundant = sum(filter_id in failed for _, failed in already_removed)
                unique_fails = sum(
                    failed == {filter_id} for _, failed in partition_docs
                )
                lost_counts = (
                    sum(n in labeled_ids for n, _ in removed)
                    for labeled_ids in (good_ids, toxic_ids)
                )
                rows.append(
                    (
                        partition,
                        order,
                        step,
                        len(remaining),
                        len(removed),
                        redundant,
                        unique_fails,
                        *lost_counts,
                    )
                )
                already_removed += removed
                shapley[filter_id] += len(removed)
        expected += [(*row, shapley[row[1][row[2] - 1]]) for row in rows]
    return expected


@pytest.mark.parametrize("n", [1, 3, 5])
def test_removal_rank_intervals_match_enumerated_permutations(n):
    for mask in range(1, 1 << n):
        intervals = filter_audit.removal_rank_intervals(mask, n)
        covered = sorted((rank, step) for step, ranks in intervals for rank in ranks)
        assert covered == [
            (rank, 1 + [mask >> bit & 1 for bit in order].index(1))
            for rank, order in enumerate(permutations(range(n)))
        ]


def test_audit_matches_brute_force_on_sample_documents(spark, small_dir):
    docs = pq.read_table(
        f"{small_dir}/documents.parquet", columns=["doc_id", "text", "lang"]
    )
    labels = pq.read_table(f"{small_dir}/labels.parquet").to_pylist()
    labeled_ids = (
        {row["doc_id"] for row in labels if row[name]} for name in ("quality", "toxic")
    )
    expected = brute_force_audit(
        [tuple(row.values()) for row in docs.to_pylist()], *labeled_ids
    )
    assert_rows_equal(jobs.filter_interactions(spark, small_dir), expected)


@pytest.mark.usefixtures("as_if_huge")
def test_handles_nulls_boundary_values_duplicates_and_column_collisions(
    spark, tmp_path
):
    generator = TextGenerator(0)
    rng = random.Random(0)
    boundary_texts = [
        " ".join(f"w{n % 80}" for n in range(count)) for count in (99, 100, 101)
    ]
    texts = [*EDGE_CASE_TEXTS, *boundary_texts, "Abcdefghi😀", "Abcdefgh😀"]
    texts += [
        generate() for generate in (generator.prose, generator.junk) for _ in range(8)
    ]
    ids = [None, *range(60)]
    langs = ["en", "de", "", None]
    docs = [(rng.choice(ids), rng.choice(texts), rng.choice(langs)) for _ in range(120)]
    docs += docs[:30] + [(100 + n, text, "fr") for n, text in enumerate(texts)]
    columns = dict(zip(("doc_id", "text", "lang"), zip(*docs)))
    columns |= dict.fromkeys(("part", "mask", "digest", "good"), ["x"] * len(docs))
    pq.write_table(pa.table(columns), tmp_path / "documents.parquet")
    labels = [(rng.randrange(60), *rng.choices([0, 1, None], k=2)) for _ in range(80)]
    label_columns = dict(zip(("doc_id", "quality", "toxic"), zip(*labels)))
    pq.write_table(pa.table(label_columns), tmp_path / "labels.parquet")

    labeled_ids = ({row[0] for row in labels if row[index]} for index in (1, 2))
    expected = brute_force_audit(docs, *labeled_ids)
    assert_rows_equal(jobs.filter_interactions(spark, str(tmp_path)), expected)


def test_custom_filters_with_many_duplicates(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "IF(id < 2, 'rare', 'same') AS text"
    )
    masks_df = filter_audit.failure_masks(
        docs_df, [F.col("text") == "rare"], F.lit("all")
    )
    counts_df = filter_audit.count_masks(masks_df, 1, {})
    assert "partial_min" in get_physical_plan(counts_df).split("Window")[1]
    assert_rows_equal(
        filter_audit.audit_orders(counts_df, "RC").drop("part"),
        [
            ("RC", 1, 29_998, 2, 0, 1, 3),
            ("RC", 2, 1, 29_997, 1, 29_997, 59_995),
            ("CR", 1, 2, 29_998, 0, 29_997, 59_995),
            ("CR", 2, 1, 1, 1, 1, 3),
        ],
    )


def test_rejects_too_many_filters(spark):
    with pytest.raises(ValueError, match="1 to 7"):
        filter_audit.audit_orders(table(spark, "part string, mask int", []), "ABCDEFGH")

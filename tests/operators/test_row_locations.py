"""Tests for tracing rows of a table without a key to their source file and row index."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from capweave.operators.sets import locate_missing_rows
from capweave.plans.extracts.jobs import link_extract
from capweave.plans.quality.jobs import dropped_row_locations
from capweave.session import session_settings
from tests.support import assert_rows_equal, table


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("split_bytes", ["2k", "128m"])
def test_locates_all_unmatched_rows_regardless_of_split_size(
    spark, tmp_path, split_bytes
):
    rng = random.Random(0)
    reference_rows = [(None, "a"), (1, None), (1, "a")]
    expected = []
    for name in ("plain.parquet", "50% a+b é.parquet"):
        rows = [
            (rng.choice([None, 1, 2]), rng.choice([None, "a", "A "]))
            for _ in range(600)
        ]
        columns = dict(zip(["row_number", "b.c"], zip(*rows)))
        pq.write_table(pa.table(columns), tmp_path / name, row_group_size=25)
        expected += [
            (name, index, *row)
            for index, row in enumerate(rows)
            if row not in reference_rows
        ]
    reference_df = table(spark, "n int, `b.c` string, extra int", reference_rows * 3)

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        missing = locate_missing_rows(
            spark.read.parquet(str(tmp_path)), reference_df, {"row_number": "n"}
        )
        assert missing.columns[1:] == [
            "source_file",
            "row_number",
            "row_number_2",
            "b.c",
        ]
        assert_rows_equal(missing.drop("source_folder"), expected)
        assert missing.first().source_folder.endswith(str(tmp_path))


def test_dropped_and_extracted_links_reconcile_with_source(spark, medium_dir):
    links = pq.read_table(f"{medium_dir}/company_links.parquet").to_pylist()
    extracted = link_extract(spark, medium_dir).collect()
    indexed = enumerate(tuple(link.values()) for link in links)
    expected = [
        ("company_links.parquet", index, *link)
        for index, link in indexed
        if link not in extracted
    ]
    assert expected and len(expected) + len(extracted) == len(links)
    assert_rows_equal(dropped_row_locations(spark, medium_dir), expected)

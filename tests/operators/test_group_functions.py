"""Tests for user-defined group aggregations and transforms, using pandas as a reference."""

from __future__ import annotations

from collections import Counter
from operator import add

import numpy as np
import pandas as pd
import pytest

from capweave.operators import group_functions
from capweave.operators.group_functions import (
    GroupSummary,
    RowTransform,
    summarise_groups,
    transform_groups,
)
from capweave.operators.moments import weighted_moments
from capweave.plans.lending.jobs import user_group_function
from capweave.session import session_settings
from tests.support import assert_rows_equal, table

SMALL_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
MODE_SUMMARY = GroupSummary(
    ["word"],
    "mode string, n bigint",
    lambda batch: Counter(batch["word"].drop_null().to_pylist()),
    add,
    lambda counts: {
        "mode": max(sorted(counts), key=counts.get, default=None),
        "n": counts.total(),
    },
)
IS_MODE_TRANSFORM = RowTransform(
    ["word"],
    "usual boolean, n int",
    lambda batch, summaries: {
        "usual": batch["word"].to_pandas() == summaries["mode"].to_pandas(),
        "n": summaries["n"],
    },
)


def test_rate_z_scores_match_pandas(spark, small_dir):
    expected = []
    trades = pd.read_parquet(f"{small_dir}/repo_trades.parquet")
    for cusip, group in trades.groupby("cusip", dropna=False):
        valid = group[group.rate.notna() & (group.start_leg_amount > 0)]
        group = group.assign(
            n=np.nan if pd.isna(cusip) else len(valid), skew=np.nan, score=np.nan
        )
        if pd.notna(cusip) and valid.rate.nunique() > 1:
            mean = np.average(valid.rate, weights=valid.start_leg_amount)
            moment_terms = [(valid.rate - mean) ** power for power in (2, 3)]
            variance, third_moment = np.average(
                moment_terms, axis=1, weights=valid.start_leg_amount
            )
            group = group.assign(skew=third_moment / variance**1.5)
            group = group.assign(score=(group.rate - mean) / variance**0.5)
        selected = group[["trade_id", "cusip", "rate", "n", "skew", "score"]].astype(
            object
        )
        expected += selected.where(selected.notna(), None).values.tolist()
    with session_settings(spark, SMALL_BATCHES):
        assert_rows_equal(
            user_group_function(spark, small_dir), expected, tolerance=1e-8
        )


@pytest.mark.usefixtures("either_size")
def test_handles_custom_state_composite_keys_nulls_and_column_collisions(
    spark, monkeypatch
):
    monkeypatch.setattr(group_functions, "OPEN_GROUPS", 1)
    rows = [("a", 1, "x")] * 9 + [
        ("a", 1, "y"),
        ("a", 2, None),
        ("A ", 1, "z"),
        (None, 1, "x"),
    ]
    df = table(spark, "`k.1` string, k2 int, word string, n string", rows).repartition(
        3
    )
    with session_settings(spark, SMALL_BATCHES):
        assert_rows_equal(
            summarise_groups(df, ["k.1", "k2"], MODE_SUMMARY),
            [("a", 1, "x", 10), ("a", 2, None, 0), ("A ", 1, "z", 1)],
        )
        added_values = [(10, True)] * 9 + [
            (10, False),
            (0, False),
            (1, True),
            (None, None),
        ]
        assert_rows_equal(
            transform_groups(df, ["k.1", "k2"], MODE_SUMMARY, IS_MODE_TRANSFORM),
            map(add, rows, added_values),
        )
    assert transform_groups(
        df.limit(0), ["k2"], MODE_SUMMARY, IS_MODE_TRANSFORM
    ).isEmpty()


@pytest.mark.usefixtures("as_if_huge")
def test_skewed_group_is_split_across_tasks(spark):
    df = spark.range(0, 4000, 1, 4).selectExpr("'hot' AS key", "'x' AS word")
    max_batch_summary = GroupSummary(
        ["word"], "n int", len, max, lambda max_rows: {"n": max_rows}
    )
    assert_rows_equal(summarise_groups(df, ["key"], max_batch_summary), [("hot", 1000)])

    shuffle_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, shuffle_conf):
        transformed = transform_groups(df, ["key"], MODE_SUMMARY, IS_MODE_TRANSFORM)
        partition_sizes = Counter(
            transformed.selectExpr("spark_partition_id()", "n").collect()
        )
    assert partition_sizes.total() == 4000 and max(partition_sizes.values()) <= 2000


def test_merged_moments_avoid_catastrophic_cancellation(spark):
    df = spark.range(0, 300, 1, 5).selectExpr(
        "0 AS key", "1e8 + IF(id < 100, 3, 0) AS x", "2 w"
    )
    moments = summarise_groups(df, ["key"], weighted_moments("x", "w"))
    assert_rows_equal(moments, [(0, 300, 1e8 + 1, 2**0.5, 2**-0.5)], tolerance=1e-7)

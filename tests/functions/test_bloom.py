"""Test that the Bloom filter keeps all matches and drops most other rows before a shuffle."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from capweave.functions import bloom
from capweave.functions.bloom import might_match
from capweave.indices import holdings
from capweave.indices.membership import may_be_member, with_membership_periods
from capweave.plans import inputs
from capweave.plans.constituents.jobs import member_weights
from tests.support import assert_rows_equal, get_physical_plan


def test_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 100_000, 10).selectExpr("id", "nullif(id % 3, 0) AS kind")
    probe_df = spark.range(100_000).selectExpr(
        "int(id) AS n", "int(nullif(id % 3, 0)) AS k"
    )
    hits_df = probe_df.filter(might_match(keys_df, ["n", "k"], 10_000))
    true_pos, false_pos = hits_df.selectExpr(
        "count_if(n % 10 = 0)", "count_if(n % 10 > 0)"
    ).first()
    assert true_pos == 10_000 and false_pos < 900


@pytest.mark.parametrize("n_keys", [0, 100, 10**12])
def test_inaccurate_key_count_causes_no_false_negatives(spark, monkeypatch, n_keys):
    monkeypatch.setattr(bloom, "MAX_WORDS", 8)
    keys_df = spark.range(500)
    assert keys_df.filter(might_match(keys_df, ["id"], n_keys)).count() == 500


def test_empty_filter_rejects_all_rows(spark):
    assert spark.range(99).filter(might_match(spark.range(0), ["id"], 0)).isEmpty()


@pytest.mark.usefixtures("as_if_huge")
def test_filters_most_non_member_rows_before_shuffle(spark, medium_dir):
    date_range = inputs.INDEX_START, inputs.EXTRACT_END
    prices = inputs.load_panel_sources(spark, medium_dir, *date_range)[0]
    memberships = inputs.membership(spark, medium_dir)
    non_members = with_membership_periods(prices, memberships, how="left_anti")
    assert (
        non_members.agg(
            F.avg(may_be_member(memberships, *date_range).cast("int"))
        ).first()[0]
        < 0.15
    )

    weights = member_weights(spark, medium_dir)
    plan_prefix = get_physical_plan(weights).split("xxhash64")[0].splitlines()
    assert "Filter" in plan_prefix[-1] and "Exchange" in "".join(plan_prefix[-3:])
    assert_rows_equal(
        weights, holdings.member_weights(*inputs.load_index_inputs(spark, medium_dir))
    )

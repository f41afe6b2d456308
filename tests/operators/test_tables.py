"""Tests for reshaping, aligning, comparing and profiling tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from capweave.operators import joins, profiling, reshape, sets
from capweave.operators.describe import describe
from tests.support import assert_rows_equal, table


def test_reorders_columns(spark):
    df = table(spark, "a int, b int, c int, d int", [])
    assert reshape.move_column(df, "a", 2).columns == ["b", "c", "a", "d"]
    assert reshape.move_to_front(df, ["d", "b"]).columns == ["d", "b", "a", "c"]


def test_drop_duplicate_columns_keeps_first(spark):
    df = reshape.drop_duplicate_columns(spark.sql("SELECT 1 AS a, 2 AS b, 3 AS a"))
    assert df.first().asDict() == {"a": 1, "b": 2}


def test_handles_special_characters_and_duplicates_in_column_names(spark):
    df = spark.sql("SELECT 2 * 1.5, 1 AS `a``b`, 2 AS x, 3 AS X, 4 AS x_2, 2 * 1.5")
    assert reshape.drop_duplicate_columns(df).columns == [
        "(2 * 1.5)",
        "a`b",
        "x",
        "x_2",
    ]
    renamed = reshape.rename_duplicate_columns(df)
    assert renamed.columns == ["(2 * 1.5)", "a`b", "x", "X_3", "x_2", "(2 * 1.5)_2"]
    reordered = reshape.move_column(
        reshape.move_to_front(renamed, ["a`b"]), "(2 * 1.5)", 4
    )
    assert_rows_equal(reordered, [(1, 2, 3, 4, 3, 3)])


def test_pivot_dynamic_infers_columns_from_data(spark):
    rows = [(1, 10, 1.0), (1, 10, 2.0), (1, 9, None), (2, 0, 5.0), (3, None, 7.0)]
    df = table(spark, "day int, code int, x double", rows)
    wide = reshape.pivot_dynamic(df, ["day"], "code", F.avg("x"))
    assert wide.columns == ["day", "0", "9", "10"]
    assert_rows_equal(wide, [(1, None, None, 1.5), (2, 5.0, None, None)])
    with pytest.raises(ValueError, match="more than 2"):
        reshape.pivot_dynamic(df, ["day"], "code", F.avg("x"), max_columns=2)


def test_unpivot_and_pivot_round_trip(spark):
    rows = [(1, 0.5, None), (2, None, None)]
    wide = table(spark, "id int, x double, y double", rows)
    long = reshape.unpivot_long(wide, ["id"], ["x", "y"])
    assert long.count() == 4
    assert_rows_equal(
        reshape.pivot_wide(long, ["id"], "variable", "value", {"x": "x", "y": "y"}),
        rows,
    )


def test_pivot_wide_rejects_duplicate_keys(spark):
    df = table(spark, "id int, key string, x int", [(1, "k", 1), (1, "k", 2)])
    with pytest.raises(SparkRuntimeException, match="several rows"):
        reshape.pivot_wide(df, ["id"], "key", "x", {"k": "k"}).collect()


def test_align_series_suffixes_only_colliding_columns(spark):
    official = table(spark, "date int, ret int", [(1, 10), (2, 20)])
    rebuilt = table(spark, "date int, ret int, n int", [(2, 21, 5), (3, 31, 6)])
    aligned = joins.align_series(official, rebuilt).collect()
    assert [row.asDict() for row in aligned] == [
        {"date": 2, "ret": 20, "ret_manual": 21, "n": 5}
    ]


def test_set_operations_are_null_safe(spark):
    left = table(spark, "x int", [(1,), (1,), (2,), (2,), (None,)])
    right = table(spark, "x int", [(1,), (None,), (3,)])
    assert_rows_equal(sets.row_difference(left, right), [(2,), (2,)])
    assert_rows_equal(sets.key_union(left, right, ["x"]), [(1,), (2,), (3,), (None,)])
    assert_rows_equal(sets.key_intersection(left, right, ["x"]), [(1,), (None,)])
    assert_rows_equal(
        sets.merge_stats(left, right, ["x"]), [(3, 3, 4, 2, 2, 1, 1, 0.5, 2 / 3, 2 / 3)]
    )


def test_approx_merge_stats_beyond_sketch_capacity(spark):
    left = spark.range(400_000)
    right = spark.range(300_000, 500_000)
    estimates = sets.approx_merge_stats(left.union(left), right, ["id"]).first()
    assert tuple(estimates)[:3] == pytest.approx((400_000, 200_000, 500_000), rel=0.02)
    assert estimates.approx_intersection == pytest.approx(100_000, abs=10_000)


def test_approx_merge_stats_with_empty_table(spark):
    assert_rows_equal(
        sets.approx_merge_stats(spark.range(0), spark.range(3), ["id"]), [(0, 3, 3, 0)]
    )


@pytest.mark.usefixtures("either_size")
def test_describe_matches_pandas(spark):
    rng = np.random.default_rng(6)
    pdf = pd.DataFrame(
        {"tied": rng.choice([1, 1, 1, 2, 9], 102), "far": 1e6 + rng.random(102)}
    )
    rows = [{**row, "constant": 0.1} for row in pdf.to_dict("records")] + [
        {"lone": 5.0}
    ]
    schema = "tied int, far double, constant double, lone double, empty double"
    df = table(spark, schema, rows)
    assert_rows_equal(
        describe(df, df.columns),
        [
            *((name, 102, *pdf[name].describe().tolist()[1:]) for name in pdf),
            ("constant", 102, 0.1, 0.0, *[0.1] * 5),
            ("lone", 1, 5.0, None, *[5.0] * 5),
            ("empty", 0, *[None] * 7),
        ],
    )


def test_profiles_compare_numbers_by_value_and_strings_exactly(spark):
    rows = [(0.0, "\u00e9"), (-0.0, "e\u0301"), (None, "")]
    populated_df = table(spark, "x double, s string", rows)
    empty_df = table(spark, "d date", [])
    assert_rows_equal(
        profiling.profile_tables({"full": populated_df, "empty": empty_df}),
        [
            ("full", "x", "double", 3, 2, 1),
            ("full", "s", "string", 3, 3, 3),
            ("empty", "d", "date", 0, 0, 0),
        ],
    )

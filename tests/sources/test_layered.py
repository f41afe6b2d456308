"""Tests for layered tables: versioning, compaction, and the I/O and shuffle cost of updates."""

from __future__ import annotations

import math
import random
from itertools import pairwise
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from capweave.sources import files, layered, layers
from capweave.sources.layered import LayeredTable, UpsertTable, select_layers_to_compact
from capweave.sources.layers import Layer
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    get_physical_plan,
    rows_moved,
    stop_at_call,
    table,
)

SCHEMA = "id bigint, age int"


@pytest.fixture
def ages(spark, tmp_path):
    return UpsertTable(
        spark, str(tmp_path / "a b"), StructType.fromDDL(SCHEMA), ["id"], ["age"]
    )


@pytest.fixture
def ledger(spark, tmp_path):
    return LayeredTable(
        spark, str(tmp_path), StructType.fromDDL(SCHEMA), ["id"], file_rows=500
    )


def size(paths):
    return sum(Path(str(path).removeprefix("file://")).stat().st_size for path in paths)


def test_time_travel_is_unaffected_by_later_appends_and_compaction(
    spark, ages, monkeypatch
):
    monkeypatch.setattr(layered, "FAN_IN", 3)
    assert not ages.exists() and ages.read().isEmpty()
    rng = random.Random(0)
    max_age_by_id = {}
    expected = []
    for _ in range(5):
        rows = [(rng.randrange(40), rng.randrange(9)) for _ in range(25)]
        ages.append(table(spark, SCHEMA, rows * 2))
        max_age_by_id = dict(sorted([*max_age_by_id.items(), *rows]))
        expected.append(list(max_age_by_id.items()))
    ages.compact()

    assert (ages.snapshot().version, len(ages.snapshot().layers)) == (4, 1)
    history = ages.history().collect()
    for version, rows in enumerate(expected):
        assert_rows_equal(ages.read(version), rows)
        assert_rows_equal(
            [row[:2] for row in history if row[2] <= version <= row[3]], rows
        )
    for reader in (ages.read, ages.history, ages.changes):
        with pytest.raises(LookupError, match="no version 5"):
            reader(5)


@pytest.mark.parametrize("since", [2, 3])
def test_history_and_changes_since_version_skip_obsolete_folders(spark, ages, since):
    rng = random.Random(2)
    max_age_by_id = {}
    snapshots = []
    for version in range(6):
        rows = [(rng.randrange(30), rng.randrange(20)) for _ in range(15)]
        ages.append(table(spark, SCHEMA, rows))
        snapshots.append(max_age_by_id := dict(sorted([*max_age_by_id.items(), *rows])))
        if version in (2, 4):
            ages.compact()

    history = ages.history(since)
    changes = ages.changes(since)
    obsolete = ages.obsolete_folders(oldest_version=since)
    scanned = {
        Path(file).parents[1].name
        for file in history.inputFiles() + changes.inputFiles()
    }
    assert obsolete and scanned.isdisjoint(Path(folder).name for folder in obsolete)
    history_rows = history.collect()
    for version in range(since, 6):
        active_rows = [row[:2] for row in history_rows if row[2] <= version <= row[3]]
        assert_rows_equal(active_rows, snapshots[version].items())
    expected = [
        (version, key, snapshots[version - 1].get(key), age)
        for version in range(since + 1, 6)
        for key, age in snapshots[version].items() - snapshots[version - 1].items()
    ]
    assert_rows_equal(
        changes.select("version", "new.id", "old.age", "new.age"), expected
    )


def test_history_identifies_layers_without_regex_on_file_paths(spark, ages):
    for rows in ([(1, None), (2, 1), (3, 1)], [(1, 2), (1, 2)], [(1, 3), (2, None)]):
        ages.append(table(spark, SCHEMA, rows))
    assert "regexp" not in get_physical_plan(ages.history())
    expected = [(1, None, 0, 0), (1, 2, 1, 1), (1, 3, 2, 2), (2, 1, 0, 2), (3, 1, 0, 2)]
    assert_rows_equal(ages.history(), expected)


def test_replace_resets_history_and_makes_old_folders_obsolete(spark, ages):
    ages.append(table(spark, SCHEMA, [(1, 5)]), label="first")
    ages.replace(ages.read().selectExpr("id + 1 AS id", "age"))
    assert_rows_equal(ages.history(), [(2, 5, 1, 1)])
    assert ages.snapshot().label is None
    assert (
        len(ages.obsolete_folders(oldest_version=0)),
        len(ages.obsolete_folders()),
    ) == (0, 1)


def test_crashes_and_null_keys_leave_table_unchanged(spark, ages):
    for rows in ([(1, 1), (2, 1)], [], [(1, 2)]):
        ages.append(table(spark, SCHEMA, rows))
    before = ages.snapshot()
    for operation in (
        ages.compact,
        lambda: ages.append(table(spark, SCHEMA, [(1, 9)])),
    ):
        with stop_at_call(files, "create_note"), pytest.raises(SimulatedCrash):
            operation()
    with pytest.raises(ValueError, match="null in id"):
        ages.append(table(spark, SCHEMA, [(None, 1), (3, 1)]))
    assert ages.snapshot() == before and before.version == 1
    assert_rows_equal(ages.read(), [(1, 2), (2, 1)])


def test_compaction_preserves_concurrent_appends(spark, ages):
    for row in ((1, 1), (1, 2)):
        ages.append(table(spark, SCHEMA, [row]))
    staged = ages.stage(table(spark, SCHEMA, [(1, 3), (2, 1)]))
    original_write = layers.write_layers

    def commit_then_write(*args):
        ages.commit(staged)
        return original_write(*args)

    with mock.patch.object(layers, "write_layers", commit_then_write):
        ages.compact()
    assert len(ages.snapshot().layers) == 2
    assert_rows_equal(ages.read(), [(1, 3), (2, 1)])


def test_rows_unaffected_by_upsert_are_not_shuffled(spark, ages):
    ages.replace(spark.range(50_000).selectExpr("id", "0 AS age"))
    ages.append(spark.range(0, 50_000, 100).selectExpr("id", "1 AS age"))
    base_layer, delta_layer = ages.snapshot().layers
    unaffected_df, candidates_df = ages._split(base_layer, [delta_layer])
    assert 500 <= candidates_df.count() < 1_200
    assert get_physical_plan(unaffected_df).split("Subquery")[0].count("Exchange") == 0
    assert_rows_equal(ages.read().groupBy("age").count(), [(0, 49_500), (1, 500)])


def test_compaction_copies_unaffected_rows_in_order_without_shuffle(spark, ages):
    ages.replace(spark.range(50_000).selectExpr("id", "0 AS age"))
    ages.append(spark.range(0, 50_100, 100).selectExpr("id", "1 AS age"))
    with rows_moved(spark) as metrics:
        ages.compact()
    assert 501 < metrics["shuffled"] < 5_000
    assert_rows_equal(ages.read().groupBy("age").count(), [(0, 49_500), (1, 501)])

    [layer] = ages.snapshot().layers
    assert (layer.rows, layer.low, layer.high) == (50_001, 0, 50_000)
    part_files = Path(ages.log.folder(layer.folder)).glob("*.parquet")
    ids_by_file = [pq.read_table(path)["id"].to_pylist() for path in part_files]
    assert (
        sum(
            prev_id > next_id
            for ids in ids_by_file
            for prev_id, next_id in pairwise(ids)
        )
        < 8
    )


@pytest.mark.parametrize("changed", [[(1, None), (2, 5)], [(1, 1), (2, 1), (3, 1)]])
def test_compaction_matches_merge_on_read_for_duplicates_and_nulls(
    spark, ages, changed
):
    ages.replace(
        table(spark, SCHEMA, [(1, 0), (1, 0), (2, None), (9, None), (9, None)])
    )
    ages.append(table(spark, SCHEMA, changed * 2))
    before = ages.read().collect()
    ages.compact()
    assert len(ages.snapshot().layers) == 1 and before.count((9, None)) == 2
    assert_rows_equal(ages.read(), before)


def test_io_per_batch_stays_bounded_with_late_duplicates(spark, ledger):
    bytes_read, bytes_written = [], []
    for batch in range(20):
        late_duplicates = table(spark, "id bigint", [(7,), (batch * 500,)])
        batch_df = spark.range(batch * 1000, batch * 1000 + 1000, 1, 1).union(
            late_duplicates
        )
        new_df = ledger.without_stored(batch_df.selectExpr("id", "hash(id) AS age"))
        bytes_read.append(size(new_df.inputFiles()))
        ledger.append(new_df)
        bytes_written.append(
            size(Path(ledger.log.folder(ledger.snapshot().added.folder)).glob("part*"))
        )

    assert_rows_equal(
        ledger.read().selectExpr("count(*)", "count(DISTINCT id)"), [(20_000, 20_000)]
    )
    assert max(bytes_written) < 1.2 * min(bytes_written) and max(
        bytes_read
    ) < 1.2 * min(bytes_written)
    assert len(ledger.snapshot().layers) < layered.FAN_IN


def test_deduplication_handles_sparse_and_boundary_keys(spark, ledger):
    rng = random.Random(1)
    ids = [-(2**63), 2**63 - 1, *(rng.randrange(-(2**63), 2**63) for _ in range(2000))]
    ledger.append(table(spark, SCHEMA, [(key, 0) for key in ids[:1500]]))
    new_df = ledger.without_stored(table(spark, SCHEMA, [(key, 0) for key in ids * 2]))
    assert_rows_equal(new_df, [(key, 0) for key in ids[1500:]])


def test_heavily_duplicated_rows_are_aggregated_before_shuffle(spark, ledger):
    ledger.append(table(spark, SCHEMA, [(2, 0)]))
    new_df = ledger.without_stored(
        spark.range(0, 60_000, 1, 2).selectExpr("id % 3 AS id", "0 age")
    )
    assert (
        "HashAggregate"
        in get_physical_plan(new_df).split("Range")[0].rsplit("Exchange", 1)[1]
    )
    assert_rows_equal(new_df, [(0, 0), (1, 0)])


def test_compaction_keeps_layer_count_and_write_amplification_logarithmic():
    stack, rows_rewritten, num_appends = [], 0, 20_000
    for _ in range(num_appends):
        stack.append(Layer("", 1, 1, 0, 0))
        if to_compact := select_layers_to_compact(stack):
            stack[-len(to_compact) :] = [
                Layer("", sum(layer.rows for layer in to_compact), 1, 0, 0)
            ]
            rows_rewritten += stack[-1].rows
        assert len(stack) <= layered.FAN_IN + math.log2(num_appends)
    assert rows_rewritten <= num_appends * math.log2(num_appends)

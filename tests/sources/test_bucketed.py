"""Tests for tables bucketed by security: shuffle-free lags and joins, and atomic rebuilds."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from capweave.indices.market import value_weighted_index
from capweave.operators.intervals import join_same_month, join_spells
from capweave.operators.timeseries import with_calendar_lag, with_row_lags
from capweave.plans.securities.jobs import security_history_store
from capweave.securities.panel import build_panel
from capweave.sources.bucketed import MAX_BUCKETS, BucketedStore, choose_bucket_count
from capweave.sources.tables import read_source
from tests.support import assert_rows_equal, get_physical_plan

pytestmark = pytest.mark.usefixtures("as_if_huge")

SORT_COLUMNS = {"msf": ["date"], "msenames": ["namedt"], "msedelist": []}
QUERIES = {
    "names": lambda msf, msenames, **_: join_spells(
        msf, msenames, ["permno"], "namedt", "nameendt"
    ),
    "events": lambda msf, msedelist, **_: join_same_month(
        msf, msedelist, ["permno"], "dlstdt"
    ),
    "row lags": lambda msf, **_: with_row_lags(
        msf, ["prc"], ["permno"], ["date"], [1, -2]
    ),
    "calendar lag": lambda msf, **_: with_calendar_lag(msf, "prc", ["permno"], "ME"),
    "panel": lambda msf, msenames, msedelist: build_panel(msf, msenames, msedelist),
}


@pytest.fixture(scope="module")
def sources(spark, awkward_dir):
    return {name: read_source(spark, awkward_dir, name) for name in SORT_COLUMNS}


@pytest.fixture(scope="module")
def store(spark, sources, tmp_path_factory):
    bucketed_store = BucketedStore(
        spark, str(tmp_path_factory.mktemp("buckets") / "it's here")
    )
    assert not bucketed_store.exists()
    bucketed_store.replace(sources, "permno", SORT_COLUMNS, buckets=4)
    return bucketed_store


@pytest.mark.parametrize("study", QUERIES)
def test_lags_and_joins_on_bucket_key_avoid_shuffle(sources, store, study):
    unbucketed = QUERIES[study](**sources)
    bucketed = QUERIES[study](**store.read())
    assert "hashpartitioning" in get_physical_plan(unbucketed)
    assert "hashpartitioning" not in get_physical_plan(bucketed)
    assert "Broadcast" not in get_physical_plan(bucketed)
    assert_rows_equal(bucketed, unbucketed)


def test_market_index_avoids_shuffle_by_security(store):
    index = value_weighted_index(QUERIES["panel"](**store.read()))
    assert "hashpartitioning(permno" not in get_physical_plan(index)


def test_one_sorted_file_per_bucket_avoids_sort_for_lags(store):
    part_files = list(Path(store.log.path).glob("data/*/msf/part-*"))
    assert len(part_files) == 4
    for bucket in map(pq.read_table, part_files):
        assert bucket == bucket.sort_by(
            [("permno", "ascending"), ("date", "ascending")]
        )
    assert "Sort" not in get_physical_plan(QUERIES["row lags"](**store.read()))


def test_security_filter_prunes_buckets_in_new_session(spark, store):
    prices = BucketedStore(spark.newSession(), store.log.path).read(version=0)["msf"]
    assert "1 out of 4" in get_physical_plan(
        QUERIES["row lags"](prices.filter("permno = 3"))
    )
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("capweave")
    ]


def test_failed_rebuild_preserves_existing_tables(sources, store):
    failing_df = sources["msenames"].withColumn(
        "shrcd", F.raise_error("bad").cast("int")
    )
    with pytest.raises(SparkRuntimeException):
        store.replace(
            {"msf": sources["msf"].limit(1), "msenames": failing_df},
            "permno",
            SORT_COLUMNS,
            2,
        )
    for name, df in store.read().items():
        assert_rows_equal(df, sources[name])


def test_obsolete_folders_exclude_retained_versions(spark, tmp_path):
    bucketed_store = BucketedStore(spark, str(tmp_path))
    assert bucketed_store.obsolete_folders() == []
    for size in (1, 2):
        bucketed_store.replace({"ids": spark.range(size)}, "id", {}, buckets=1)
    oldest_folder = bucketed_store.log.folder(bucketed_store.log[0]["folder"])
    assert [bucketed_store.obsolete_folders(keep) for keep in (0, 1, 2)] == [
        [oldest_folder],
        [oldest_folder],
        [],
    ]


def test_security_history_plan_has_no_exchange(spark, awkward_dir):
    assert "Exchange" not in get_physical_plan(
        security_history_store(spark, awkward_dir)
    )


def test_bucket_count_scales_with_data_size(spark):
    assert choose_bucket_count(spark, 0) >= spark.sparkContext.defaultParallelism
    assert (
        choose_bucket_count(spark, 2**40),
        choose_bucket_count(spark, 2**50),
    ) == (4096, MAX_BUCKETS)

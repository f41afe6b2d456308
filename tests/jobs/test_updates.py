"""Upserts and incremental refreshes must produce the same result as a full rebuild."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from capweave.indices.refresh import MarketIndexStore, restatements
from capweave.plans.catalog import build_sql_statement
from capweave.plans.market.jobs import equal_weighted_index, value_weighted_index
from capweave.plans.updates.jobs import incremental_index_refresh, price_updates_upsert
from capweave.securities import updates
from capweave.sources.layered import LayeredTable
from capweave.sources.schemas import DELISTINGS, NAMES, PRICE_DELIVERIES, PRICES
from capweave.sources.tables import read_source, table_path
from tests.awkward import make_edge_case_tables
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_rows_equal,
    day,
    connect_duckdb,
    get_physical_plan,
    stop_at_call,
    table,
    write_sources,
)

MONTHS = ["1999-11-30", "1999-12-31", "2000-01-31", "2000-02-29", "2000-03-31"]


def test_upsert_can_be_retried_after_crash(spark, awkward_dir, tmp_path):
    with stop_at_call(LayeredTable, "commit", call=2), pytest.raises(SimulatedCrash):
        price_updates_upsert(spark, awkward_dir, str(tmp_path))
    merged = price_updates_upsert(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(merged, "price_updates_upsert", connect_duckdb(awkward_dir))


def test_out_of_order_updates_do_not_overwrite_newer_versions(
    spark, awkward_dir, tmp_path
):
    price_table = updates.open_price_table(spark, str(tmp_path / "prices"))
    updates.load_history(price_table, read_source(spark, awkward_dir, "msf"))
    price_updates = read_source(spark, awkward_dir, "msf_updates")
    price_table.append(price_updates.filter("day(issued_at) > 1"))
    price_table.append(price_updates.filter("day(issued_at) = 1"))
    merged = updates.read_current_prices(price_table)
    assert_matches_sql(merged, "price_updates_upsert", connect_duckdb(awkward_dir))


def test_refresh_is_idempotent_and_matches_full_rebuild(spark, awkward_dir, tmp_path):
    merged_dir = write_sources(tmp_path / "merged", **make_edge_case_tables())
    merged = connect_duckdb(awkward_dir).sql(
        build_sql_statement("price_updates_upsert")
    )
    merged.write_parquet(table_path(merged_dir, "msf"))
    value_weighted = value_weighted_index(spark, merged_dir, end="2024-03-31")
    rebuilt = value_weighted.join(
        equal_weighted_index(spark, merged_dir, end="2024-03-31"), "date"
    )

    for _ in range(2):
        refreshed = incremental_index_refresh(
            spark, awkward_dir, str(tmp_path / "data")
        )
        assert refreshed.dtypes == rebuilt.dtypes
        assert_rows_equal(refreshed, rebuilt)


@pytest.fixture
def prices(spark):
    rows = [
        {"permno": 1, "date": date, "ret": 0.1, "altprc": 1, "shrout": 1}
        for date in MONTHS
    ]
    return table(spark, PRICES, rows)


@pytest.fixture
def store(spark, prices, tmp_path):
    names = table(spark, NAMES, [(1, "1990-01-01", "2010-01-01", 10)])
    index_store = MarketIndexStore(
        str(tmp_path / "index"), names, table(spark, DELISTINGS, [])
    )
    index_store.build(prices)
    return index_store


def test_refresh_recomputes_only_changed_and_following_month(store, prices):
    store.refresh(
        prices.withColumn("ret", F.lit(0.5)), prices.filter(f"date = '{MONTHS[2]}'")
    )
    assert [row.vwretd for row in store.load().orderBy("date").collect()] == [
        0.1,
        0.5,
        0.5,
        0.1,
    ]


def test_restatements_report_changes_since_monthly_version(
    spark, store, prices, tmp_path
):
    def make_update(update_id, issue_date, date, **values):
        metadata = {
            "update_id": update_id,
            "issued_at": f"{issue_date}T12:00",
            "withdrawn": not values,
        }
        return {**metadata, "permno": 1, "date": date, "shrout": 1, **values}

    price_updates = [
        make_update(1, "2000-04-30", MONTHS[1], ret=0.2, altprc=1),
        make_update(2, "2000-06-01", MONTHS[1], ret=0.5, altprc=None),
        make_update(3, "2000-07-01", MONTHS[4]),
    ]
    price_table = updates.open_price_table(spark, str(tmp_path / "prices"))
    updates.load_history(price_table, prices)
    updates.publish_months(price_table, table(spark, PRICE_DELIVERIES, price_updates))
    dates = ["2000-03-31", "2000-04-01", "2000-05-31", "2000-06-01", "2030-01-01"]
    assert [updates.get_version_for_month(price_table, date) for date in dates] == [
        0,
        1,
        1,
        2,
        3,
    ]

    restated = restatements(price_table, 1, store.names, store.delistings)
    assert "1999-11-01" in get_physical_plan(restated)
    expected = [
        (day(MONTHS[1]), 0.2, 0.5, 0.3, 0.2, 0.5, 0.3, 1, 1, 0),
        (day(MONTHS[2]), 0.1, None, None, 0.1, 0.1, 0.0, 1, 1, 0),
        (day(MONTHS[4]), 0.1, None, None, 0.1, None, None, 1, None, None),
    ]
    assert_rows_equal(restated, expected)
    assert restatements(price_table, 3, store.names, store.delistings).isEmpty()


def test_deleting_earliest_months_advances_index_start_date(store, prices):
    store.refresh(
        prices.filter("year(date) = 2000"), changes=prices.filter("year(date) = 1999")
    )
    assert_rows_equal(
        store.load().selectExpr("string(date)"), [(MONTHS[3],), (MONTHS[4],)]
    )

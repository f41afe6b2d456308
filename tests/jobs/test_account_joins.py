"""Fundamentals scale with company count, so joins must not broadcast or heavily explode them."""

from __future__ import annotations

import random
import re
from unittest import mock

import pytest

from capweave.indices import factors
from capweave.plans.market.jobs import size_value_factors
from capweave.plans.securities.jobs import linked_fundamentals_panel
from capweave.securities import companies
from capweave.session import session_settings
from capweave.sources.tables import read_source
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    get_physical_plan,
    rows_moved,
    write_sources,
)

DATES = ("1999-12-31", "2000-06-30", "2000-07-31", "2022-12-30")
PRICE_DEFAULTS = {
    "permco": 1,
    "altprc": 1.0,
    "shrout": 1.0,
    "cfacshr": 1.0,
    "cfacpr": 1.0,
}


@pytest.fixture
def old_accounts_dir(spark, tmp_path):
    """Synthetic fundamentals that fit the broadcast threshold as stored, but not once exploded."""
    securities = range(1, 501)
    source_dir = write_sources(
        tmp_path,
        msf=[
            {
                "permno": n,
                "date": date,
                "prc": float(n),
                "ret": n / 1000,
                **PRICE_DEFAULTS,
            }
            for n in securities
            for date in DATES
        ],
        msenames=[(n, "1960-01-01", "2099-12-31", 10) for n in securities],
        company_links=[(str(n), n, "LC", "P", "1960-01-01") for n in securities],
        funda=[
            (
                str(n),
                "1965-12-31",
                "INDL",
                "C",
                "STD",
                None,
                None,
                None,
                n * (n % 7 + 1.0),
                0.5,
            )
            for n in securities
        ],
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        yield source_dir


def company_join_strategies(df) -> list[str]:
    return re.findall(r"(\w+Join) \[gvkey#", get_physical_plan(df))


def test_linked_panel_does_not_broadcast_fundamentals(spark, old_accounts_dir):
    linked = linked_fundamentals_panel(spark, old_accounts_dir)
    assert company_join_strategies(linked) == ["SortMergeJoin"]
    assert_matches_sql(
        linked, "linked_fundamentals_panel", connect_duckdb(old_accounts_dir)
    )


def test_portfolio_formation_does_not_broadcast_fundamentals(spark, old_accounts_dir):
    with mock.patch.object(
        factors, "materialize", wraps=factors.materialize
    ) as materialize:
        premiums = size_value_factors(spark, old_accounts_dir)
    dfs = [*(call.args[0] for call in materialize.call_args_list), premiums]
    assert [join for df in dfs for join in company_join_strategies(df)] == [
        "SortMergeJoin"
    ]
    assert_matches_sql(premiums, "size_value_factors", connect_duckdb(old_accounts_dir))


def test_shuffle_is_bounded_for_long_lived_links_and_old_fundamentals(
    spark, old_accounts_dir
):
    with rows_moved(spark) as metrics:
        assert (
            len(linked_fundamentals_panel(spark, old_accounts_dir).collect()) == 2_000
        )
    assert 2_000 < metrics["shuffled"] < 30_000


@pytest.fixture
def tangled_dir(tmp_path):
    """Synthetic links with overlaps, duplicates and nulls, skewed towards security 1."""
    rng, years = random.Random(0), range(1978, 2003)
    dates = [f"{year}-{day}" for year in years for day in ("01-01", "06-30", "12-31")]
    permnos = [*[1] * (companies.CROWDED_LINKS + 1), *[*range(2, 12), None] * 4]
    links = [
        (
            str(rng.randrange(9)),
            n,
            "LC",
            rng.choice("PC"),
            *sorted(rng.sample(dates, 2)),
        )
        for n in permnos
    ]
    links += [("1", 2, "LC", "P", None, dates[-1]), ("2", 3, "LC", "C", dates[0], None)]
    links += [(None, 4, "LC", "P", "1989-12-31", "1990-01-01")]
    return write_sources(
        tmp_path,
        msf=[
            {"permno": n, "date": date, "prc": 2.0, **PRICE_DEFAULTS}
            for n in range(1, 13)
            for date in dates
        ],
        msenames=[(n, "1960-01-01", "2099-12-31", 10) for n in range(1, 13)],
        company_links=links + links[-20:],
        funda=[
            (
                str(n),
                date,
                "INDL",
                "C",
                "STD",
                None,
                None,
                None,
                rng.choice([None, n + 1.0]),
                0.5,
            )
            for n in range(1, 9)
            for date in rng.sample(dates, 2 * n)
        ],
    )


@pytest.mark.usefixtures("either_size")
def test_linked_panel_handles_edge_cases_across_decade_boundaries(spark, tangled_dir):
    linked = linked_fundamentals_panel(spark, tangled_dir)
    assert_matches_sql(linked, "linked_fundamentals_panel", connect_duckdb(tangled_dir))


def test_only_skewed_security_has_links_resolved_per_year(spark, tangled_dir):
    links = companies.filter_usable_links(
        read_source(spark, tangled_dir, "company_links")
    )
    intervals = companies._owner_spells(links, "1965-01-01", "2022-12-31")
    multi_year_permnos = {
        row.permno
        for row in intervals.filter("year(first_day) < year(last_day)").collect()
    }
    assert multi_year_permnos == set(range(2, 12))

"""Compare job output on the edge-case tables with row-by-row Python reference implementations."""

from __future__ import annotations

import math
import statistics
from collections import Counter
from itertools import accumulate, product

import numpy as np
import pytest

from capweave.plans.catalog import get_all_jobs
from tests.awkward import make_edge_case_tables
from tests.by_hand import (
    POOR_PERFORMANCE_CODES,
    first_non_null,
    group_rows,
    abs_or_none,
    mean,
    month_index,
    record,
    times,
    reference_weighted_panel,
)
from tests.support import assert_rows_equal, day

TABLES = {
    name: [record(row) for row in rows]
    for name, rows in make_edge_case_tables().items()
}
PANEL = reference_weighted_panel(TABLES)
LINKS = [
    link
    for link in TABLES["company_links"]
    if (link["linktype"] or "").startswith("L") and link["linkprim"] in ("C", "P")
]
ACCOUNTS = [
    row
    for row in TABLES["funda"]
    if (row["indfmt"], row["consol"], row["datafmt"]) == ("INDL", "C", "STD")
]


@pytest.fixture
def run(spark, awkward_dir):
    return lambda job: get_all_jobs()[job](spark, awkward_dir)


def column(rows, name):
    return [row[name] for row in rows]


def non_null_values(rows, name):
    return [row[name] for row in rows if row[name] is not None]


def select_result_columns(rows, result_df):
    return [[row[name] for name in result_df.columns] for row in rows]


def equal_and_weighted_means(rows):
    return mean(column(rows, "ret")), mean(column(rows, "ret"), column(rows, "weight"))


def test_security_panel(run):
    panel = run("security_panel")
    assert_rows_equal(panel, select_result_columns(PANEL, panel))


def test_benchmark_extract(run):
    start = day("1965-01-29")
    end = day("2022-12-31")
    extract = run("benchmark_extract")
    rows_in_range = [row for row in TABLES["msix"] if start <= row["caldt"] <= end]
    assert_rows_equal(extract, select_result_columns(rows_in_range, extract))


def test_link_extract(run):
    extract = run("link_extract")
    assert_rows_equal(
        extract,
        select_result_columns(
            (record(r, {"permno": r["lpermno"]}) for r in LINKS), extract
        ),
    )


def test_fundamentals_with_prices(run):
    prices = group_rows(TABLES["secm"], "gvkey", "datadate")
    joined_df = run("fundamentals_with_prices")
    rows = [
        record(a, p)
        for a in ACCOUNTS
        for p in prices.get((a["gvkey"], a["datadate"]), [])
    ]
    assert_rows_equal(joined_df, select_result_columns(rows, joined_df))


def test_industry_indices(run):
    rows = [
        record(r, {"industry": r["siccd"] // 100})
        for r in PANEL
        if r["siccd"] is not None
    ]
    expected = [
        (
            *key,
            len(group),
            *equal_and_weighted_means(group),
            float(sum(non_null_values(group, "cap"))),
        )
        for key, group in group_rows(rows, "industry", "date").items()
    ]
    assert_rows_equal(run("industry_indices"), expected)


def test_size_decile_indices(run):
    deciles = {}
    for (date,), rows in sorted(group_rows(PANEL, "date").items()):
        caps = [
            (times(abs_or_none(row["prc"]), row["shrout"]), row["permno"])
            for row in rows
        ]
        ranked = [security for _, security in sorted(pair for pair in caps if pair[0])]
        if date.month == 12:
            deciles[date.year + 1] = {
                s: 1 + 10 * n // len(ranked) for n, s in enumerate(ranked)
            }
    rows = [
        record(r, {"decile": deciles.get(r["date"].year, {}).get(r["permno"])})
        for r in PANEL
    ]
    groups = group_rows(rows, "decile", "date").items()
    expected = [
        (*key, len(group), *equal_and_weighted_means(group))
        for key, group in groups
        if key[0]
    ]
    assert_rows_equal(run("size_decile_indices"), expected)


def test_cross_section_return_bands(run):
    expected = []
    valid_rows = [row for row in PANEL if row["ret"] is not None and row["weight"]]
    for (date,), rows in group_rows(valid_rows, "date").items():
        returns, weights = np.array(
            sorted((row["ret"], abs(row["weight"])) for row in rows)
        ).T
        mid_cdf = (weights.cumsum() - weights / 2) / weights.sum()
        n = len(rows)
        variance = mean((returns - mean(returns, weights)) ** 2, weights)
        stddev = math.sqrt(variance * n / (n - 1)) if n > 1 else None
        expected.append(
            (date, n, *np.interp([0.25, 0.5, 0.75], mid_cdf, returns).tolist(), stddev)
        )
    assert_rows_equal(run("cross_section_return_bands"), expected, 1e-9)


def test_peer_returns(run):
    rows = [record(r, {"industry": r["siccd"] and r["siccd"] // 100}) for r in PANEL]
    expected = []
    for (date, industry), group in group_rows(rows, "date", "industry").items():
        for row in group:
            peers = [
                p
                for p in group
                if p is not row and p["ret"] is not None and p["weight"]
            ]
            peers = peers if industry is not None else []
            peer_return = mean(column(peers, "ret"), map(abs, column(peers, "weight")))
            expected.append((row["permno"], date, industry, len(peers), peer_return))
    assert_rows_equal(run("peer_return_leave_one_out"), expected)


def test_universe_sensitivity(run):
    benchmark = {row["caldt"]: row["vwretd"] for row in TABLES["msix"]}
    universes = {
        "common": reference_weighted_panel(TABLES, {10, 11}),
        "standard": PANEL,
        "all": reference_weighted_panel(TABLES, range(100)),
    }
    expected = []
    for universe, panel in universes.items():
        for (date,), rows in sorted(group_rows(panel, "date").items())[1:]:
            ew_ret, vw_ret = equal_and_weighted_means(rows)
            diff = (
                None
                if None in (vw_ret, benchmark.get(date))
                else vw_ret - benchmark[date]
            )
            expected.append((universe, date, len(rows), ew_ret, vw_ret, diff))
    assert_rows_equal(run("universe_sensitivity"), expected)


def test_delisting_bias_study(run):
    def additive(row):
        delisting_ret = row["raw_dlret"] or 0.0
        return (
            delisting_ret or None
            if row["raw_ret"] is None
            else row["raw_ret"] + delisting_ret
        )

    def performance(row):
        imputed_ret = -0.3 if row["dlstcd"] in POOR_PERFORMANCE_CODES else None
        return first_non_null(row["raw_ret"], row["raw_dlret"], imputed_ret)

    treatments = {"none": lambda row: row["raw_ret"], "imputed": lambda row: row["ret"]}
    expected = []
    for name, ret_fn in (
        treatments | {"additive": additive, "performance": performance}
    ).items():
        growth = 1.0
        for (date,), rows in sorted(group_rows(PANEL, "date").items()):
            returns = [ret for ret in map(ret_fn, rows) if ret is not None]
            growth *= 1 + (mean(returns) or 0)
            expected.append(
                (name, date, len(returns), mean(returns), growth if returns else None)
            )
    assert_rows_equal(run("delisting_bias_study"), expected)


def test_market_beta_model(run):
    market_ret = {
        date: equal_and_weighted_means(rows)[1]
        for (date,), rows in group_rows(PANEL, "date").items()
    }
    valid_rows = [
        row for row in PANEL if None not in (row["ret"], market_ret[row["date"]])
    ]
    expected = []
    for (security,), rows in group_rows(valid_rows, "permno").items():
        x, y = [market_ret[row["date"]] for row in rows], column(rows, "ret")
        if len(x) >= 3 and len(set(x)) > 1:
            beta, alpha = statistics.linear_regression(x, y)
            sse = sum((yi - alpha - beta * xi) ** 2 for xi, yi in zip(x, y))
            r2 = statistics.correlation(x, y) ** 2 if len(set(y)) > 1 else None
            expected.append(
                (security, len(x), alpha, beta, math.sqrt(sse / (len(x) - 2)), r2)
            )
    assert_rows_equal(run("market_beta_model"), expected, 1e-7)


def test_market_correlation_matrix(run):
    monthly_rows = run("market_index_compare").collect()
    expected = []
    return_cols = [
        f"{a}ret{b}{c}" for a, b, c in product(("vw", "ew"), "dx", ("", "_manual"))
    ]
    for a, b in product(return_cols, repeat=2):
        pairs = [
            (row[a], row[b]) for row in monthly_rows if None not in (row[a], row[b])
        ]
        expected.append((a, b, len(pairs), statistics.correlation(*zip(*pairs))))
    assert_rows_equal(run("market_correlation_matrix"), expected)


def test_linked_fundamentals_panel(run):
    def link_sort_key(link):
        return link["linkprim"] != "P", -link["linkdt"].toordinal(), link["gvkey"]

    expected = []
    for row in PANEL:
        date, cap = row["date"], row["market_cap"]
        links = [
            link
            for link in LINKS
            if link["lpermno"] == row["permno"] and link["linkdt"]
        ]
        active = [
            link
            for link in links
            if link["linkdt"] <= date <= (link["linkenddt"] or date)
        ]
        gvkey = min(active, key=link_sort_key, default=record())["gvkey"]
        filings = [f for f in ACCOUNTS if f["gvkey"] == gvkey and f["datadate"] <= date]
        latest = max(filings, key=lambda f: f["datadate"], default=record())
        amounts = latest["assets"], latest["liabilities"]
        book_value = None if None in amounts else (amounts[0] - amounts[1]) * 1e6
        bm_ratio = times(book_value, 1 / cap if cap else None)
        expected.append(
            (row["permno"], date, gvkey, latest["datadate"], cap, book_value, bm_ratio)
        )
    assert_rows_equal(run("linked_fundamentals_panel"), expected)


def test_company_market_cap(run):
    expected, peak_caps = [], {}
    for (issuer, date), rows in sorted(
        group_rows(TABLES["msf"], "permco", "date").items()
    ):
        caps = [
            (times(abs_or_none(row["prc"]), row["shrout"], 1000), -row["permno"])
            for row in rows
        ]
        caps = [pair for pair in caps if pair[0] is not None]
        total, main_permno = (
            (sum(cap for cap, _ in caps), -max(caps)[1]) if caps else (None, None)
        )
        if caps:
            peak_caps[issuer] = max(peak_caps.get(issuer, total), total)
        expected.append(
            (issuer, date, len(rows), total, main_permno, peak_caps.get(issuer))
        )
    assert_rows_equal(run("company_market_cap"), expected)


def test_input_validation(run):
    prices = TABLES["msf"]
    memberships = run("membership_extract").collect()
    month_counts = Counter((row["permno"], month_index(row["date"])) for row in prices)
    names = group_rows(
        (name for name in TABLES["msenames"] if name["nameendt"]), "permno"
    )
    name_match_counts = [
        sum(
            n["namedt"] <= row["date"] <= n["nameendt"]
            for n in names.get((row["permno"],), [])
        )
        for row in prices
    ]
    delistings = [row for row in TABLES["msedelist"] if (row["dlstcd"] or 0) >= 200]
    dates = set(column(prices, "date"))
    benchmark_dates = column(TABLES["msix"], "caldt")
    checks = {
        "repeated_month": [
            month_counts[r["permno"], month_index(r["date"])] > 1 for r in prices
        ],
        "no_name": [count == 0 for count in name_match_counts],
        "several_names": [count > 1 for count in name_match_counts],
        "no_market_cap": [
            None in (r["prc"], r["shrout"], r["cfacshr"]) or not r["cfacpr"]
            for r in prices
        ],
        "lost_delisting": [
            not month_counts[r["permno"], month_index(r["dlstdt"])] for r in delistings
        ],
        "unusable_spell": [
            None in m[2:4] or m.mbrstartdt > m.mbrenddt for m in memberships
        ],
        "unknown_member": [
            m.permno not in column(prices, "permno") for m in memberships
        ],
        "no_benchmark": [date not in benchmark_dates for date in dates],
    }
    expected = [(name, len(failed), sum(failed)) for name, failed in checks.items()]
    assert_rows_equal(run("input_validation"), expected)


def test_members_as_of(run):
    memberships = [m for m in run("membership_extract").collect() if None not in m[2:4]]
    expected = []
    for date in (day("2019-03-01"), day("2019-04-01")):
        members = [m for m in memberships if m.mbrstartdt <= date <= m.mbrenddt]
        for member in members:
            n_preceding = sum(
                m.indno == member.indno and m[2:4] < member[2:4] for m in members
            )
            expected.append((date, *member, n_preceding + 1))
    assert expected
    assert_rows_equal(run("members_as_of"), expected)


def test_series_outer_align(run):
    series = [
        {
            date: mean(column(rows, value_col))
            for (date,), rows in group_rows(TABLES[name], date_col).items()
        }
        for name, date_col, value_col in (
            ("msf", "date", "ret"),
            ("msix", "caldt", "ewretd"),
            ("repo_trades", "bus_dt", "rate"),
        )
    ]
    dates = {
        date for means in series for date in means if date and means[date] is not None
    }
    expected = [(date, *(means.get(date) for means in series)) for date in dates]
    assert_rows_equal(run("series_outer_align"), expected)


def test_frequency_tables(run):
    expected = []
    for name in ("bus_tenor_bin", "cusip"):
        counts = Counter(column(TABLES["repo_trades"], name))
        values = sorted(
            counts, key=lambda value: (-counts[value], value is None, value)
        )
        percentages = [100 * counts[value] / counts.total() for value in values]
        rows = zip(
            values, map(counts.get, values), percentages, accumulate(percentages)
        )
        expected += [(name, *row) for row in rows]
    assert_rows_equal(run("frequency_tables"), expected)


def test_membership_value_counts(run):
    expected = []
    for name in ("mbrflg", "indfam", "indno"):
        groups = group_rows(
            (row for row in TABLES["membership"] if row[name] is not None), name
        )
        for (value,), rows in groups.items():
            rank = 1 + sum(len(other) > len(rows) for other in groups.values())
            expected.append(
                (name, str(value), len(rows), len(set(column(rows, "permno"))), rank)
            )
    assert_rows_equal(run("membership_value_counts"), expected)


def test_describe_by_period(run):
    periods = {
        "full": range(1947, 2024),
        "early": range(1947, 1991),
        "late": range(1990, 2024),
    }
    expected = []
    for (period, years), name in product(periods.items(), ("ret", "retx")):
        values = non_null_values(
            (row for row in TABLES["msf"] if row["date"].year in years), name
        )
        quartiles = statistics.quantiles(values, method="inclusive")
        moments = len(values), statistics.fmean(values), statistics.stdev(values)
        expected.append((period, name, *moments, min(values), *quartiles, max(values)))
    assert_rows_equal(run("describe_by_period"), expected)

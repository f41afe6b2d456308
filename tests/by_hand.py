"""Row-by-row reference implementation of the panel in plain Python, used to verify the library."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

ELIGIBLE_SHARE_CODES = {10, 11, 20, 21, 40, 41, 70, 71, 73}
POOR_PERFORMANCE_CODES = {500, 520, *range(551, 575), 580, 584}
FIRST_DAY = dt.date(1964, 12, 29)
LAST_DAY = dt.date(2022, 12, 31)


def month_index(date: dt.date) -> int:
    return date.year * 12 + date.month - 1


def times(*factors):
    """Return the product of the factors, or None if any is None."""
    product = 1.0
    for factor in factors:
        if factor is None:
            return None
        product *= factor
    return product


def abs_or_none(value):
    return None if value is None else abs(value)


def first_non_null(*values):
    return next((value for value in values if value is not None), None)


def mean(values, weights=None):
    """Return the weighted mean of non-null (value, weight) pairs, or None if their weights sum to 0."""
    values = list(values)
    pairs = zip(values, [1.0] * len(values) if weights is None else weights)
    valid_pairs = [pair for pair in pairs if None not in pair]
    total_weight = sum(weight for _, weight in valid_pairs)
    return (
        sum(value * weight for value, weight in valid_pairs) / total_weight
        if total_weight
        else None
    )


def group_rows(rows, *keys) -> dict[tuple, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return dict(groups)


def record(*parts: dict) -> dict:
    """Merge dicts into a single row in which missing columns default to None."""
    return defaultdict(lambda: None, {key: part[key] for part in parts for key in part})


def reference_panel_rows(
    prices, names, delistings, share_codes=ELIGIBLE_SHARE_CODES
) -> list[dict]:
    """Build a panel row per eligible price row of any date, with the source return in ``raw_ret``."""
    rows = []
    for price in prices:
        history = (record(name) for name in names if name["permno"] == price["permno"])
        active = [
            n
            for n in history
            if n["nameendt"] and n["namedt"] <= price["date"] <= n["nameendt"]
        ]
        name = max(active, key=lambda spell: spell["namedt"], default={})
        if name.get("shrcd") not in share_codes:
            continue
        matched_delistings = [
            delisting
            for delisting in delistings
            if delisting["permno"] == price["permno"]
            if month_index(delisting["dlstdt"]) == month_index(price["date"])
        ]
        row = record(price, name, *matched_delistings, {"raw_ret": price.get("ret")})
        code = row["dlstcd"] or 0
        imputed_return = (
            -0.3 if code in POOR_PERFORMANCE_CODES else -1.0 if code >= 200 else None
        )
        row["raw_dlret"] = row["dlret"]
        for ret, dlret in (("ret", "dlret"), ("retx", "dlretx")):
            row[dlret] = first_non_null(row[dlret], imputed_return)
            row[ret] = first_non_null(row[ret], row[dlret])
        row["shrout"] = times(row["shrout"], 1000)
        row["adj_shrout"] = times(row["shrout"], row["cfacshr"])
        row["adj_prc"] = times(
            abs_or_none(row["prc"]), 1 / row["cfacpr"] if row["cfacpr"] else None
        )
        row["market_cap"] = times(row["adj_prc"], row["adj_shrout"])
        rows.append(row)
    return rows


def reference_weighted_panel(tables, share_codes=ELIGIBLE_SHARE_CODES) -> list[dict]:
    """Build the study window's panel, adding ``cap`` and the previous month's cap as ``weight``."""
    prices = [row for row in tables["msf"] if FIRST_DAY <= row["date"] <= LAST_DAY]
    rows = reference_panel_rows(
        prices, tables["msenames"], tables["msedelist"], share_codes
    )
    month_end_caps = {}
    for row in sorted(rows, key=lambda row: row["date"]):
        row["cap"] = times(row["shrout"], row["altprc"])
        if row["cap"] is not None:
            month_end_caps[row["permno"], month_index(row["date"])] = row["cap"]
    for row in rows:
        row["weight"] = month_end_caps.get(
            (row["permno"], month_index(row["date"]) - 1)
        )
    return rows

"""The security panel: prices with point-in-time attributes, delisting returns and market caps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capweave.functions import caps, delisting
from capweave.functions.dates import DateLike, in_date_range, subtract_month
from capweave.operators.intervals import join_same_month, join_spells, resolve_overlaps
from capweave.sources.schemas import PANEL

# Share codes that define the market universe, and the subset for ordinary common stock.
ELIGIBLE_SHARE_CODES = (10, 11, 20, 21, 40, 41, 70, 71, 73)
COMMON_SHARE_CODES = (10, 11)


def filter_with_lookback(
    prices: DataFrame, start: DateLike | None, end: DateLike | None
) -> DataFrame:
    """Filter to the date range plus a one-month lookback, so that the first month has weights."""
    return prices.filter(in_date_range("date", start and subtract_month(start), end))


def resolve_name_overlaps(names: DataFrame) -> DataFrame:
    """Resolve overlapping name history intervals, giving precedence to the latest start date."""
    return resolve_overlaps(names, ["permno"], "namedt", "nameendt", [F.desc("namedt")])


def with_delistings(prices: DataFrame, delistings: DataFrame) -> DataFrame:
    """Join delistings to prices on security and calendar month."""
    return join_same_month(prices, delistings, ["permno"], "dlstdt")


def eligible_spells(
    names: DataFrame, share_codes: Sequence[int] | None = ELIGIBLE_SHARE_CODES
) -> DataFrame:
    """Return non-overlapping name intervals matching ``share_codes`` (None: any non-null code)."""
    share_code = F.col("shrcd")
    is_eligible = (
        share_code.isNotNull() if share_codes is None else share_code.isin(*share_codes)
    )
    return resolve_name_overlaps(names).filter(is_eligible)


def with_attributes(
    prices: DataFrame, spells: DataFrame, delistings: DataFrame
) -> DataFrame:
    """Inner join prices to the name intervals from ``eligible_spells`` and add delisting columns.

    Both joins use only the security as the join key, so prices are shuffled at most once. Rows are
    processed independently, so ``prices`` can also be a streaming DataFrame.
    """
    with_names = join_spells(
        prices, spells, ["permno"], "namedt", "nameendt", how="inner"
    )
    return with_delistings(with_names, delistings)


def eligible_rows(
    prices: DataFrame,
    names: DataFrame,
    delistings: DataFrame,
    share_codes: Sequence[int] | None = ELIGIBLE_SHARE_CODES,
) -> DataFrame:
    """Filter prices by ``share_codes`` (None: any non-null code) and add name and delisting data."""
    return with_attributes(prices, eligible_spells(names, share_codes), delistings)


def panel_columns(
    df: DataFrame,
    other_return: float | None = delisting.TOTAL_LOSS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Derive the panel columns from ``eligible_rows`` output, placing the ``keep`` columns first.

    Missing delisting returns are imputed (see ``functions.delisting``), and missing returns fall
    back to the delisting return.
    """
    imputed_return = delisting.assumed_delisting_return(other_return=other_return)
    shares = caps.shares_from_thousands()
    derived_columns = {
        "ret": F.coalesce("ret", "dlret", imputed_return),
        "retx": F.coalesce("retx", "dlretx", imputed_return),
        "dlret": F.coalesce("dlret", imputed_return),
        "dlretx": F.coalesce("dlretx", imputed_return),
        "shrout": shares,
        "adj_shrout": caps.adjusted_shares(shares),
        "adj_prc": caps.adjusted_price(),
        "market_cap": caps.adjusted_cap(shares),
    }
    return df.withColumns(derived_columns).selectExpr(*keep, *PANEL.names)


def build_panel(
    prices: DataFrame,
    names: DataFrame,
    delistings: DataFrame,
    share_codes: Sequence[int] | None = ELIGIBLE_SHARE_CODES,
    other_return: float | None = delisting.TOTAL_LOSS,
) -> DataFrame:
    """Build the security panel by applying ``panel_columns`` to all eligible price rows."""
    return panel_columns(
        eligible_rows(prices, names, delistings, share_codes), other_return
    )

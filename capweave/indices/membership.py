"""Index membership periods and point-in-time lookups.

``by`` controls the grouping: an empty sequence combines all membership periods into the headline
index, while ``["indno"]`` treats each index in the family separately.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capweave.functions import stats
from capweave.functions.bloom import might_match
from capweave.functions.dates import DateLike, date_literal, parse_date
from capweave.functions.series import series_window
from capweave.operators.intervals import (
    join_spells,
    merge_spells,
    spells_as_of,
    split_by_year,
)
from capweave.operators.ordering import with_ranks
from capweave.sources.schemas import require_columns
from capweave.sources.scratch import materialize

START, END = "mbrstartdt", "mbrenddt"


def parse_bounds(membership: DataFrame) -> DataFrame:
    """Parse the start and end strings as dates. Invalid values become null; no rows are dropped."""
    return membership.withColumns({START: parse_date(START), END: parse_date(END)})


def stays(membership: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge each security's membership intervals into continuous, non-overlapping periods."""
    require_columns(membership, [*by, "permno", START, END], "the membership table")
    return merge_spells(membership, [*by, "permno"], START, END)


def in_membership_period(date_col: str = "date") -> Column:
    """Return a predicate for whether ``date_col`` falls within the row's membership period."""
    return F.col(date_col).between(F.col(START), F.col(END))


def with_membership_periods(
    df: DataFrame, membership: DataFrame, by: Sequence[str] = (), how: str = "left"
) -> DataFrame:
    """Join each security's row to the membership period covering its date, once per index."""
    return join_spells(df, stays(membership, by), ["permno"], START, END, how=how)


def filter_members(df: DataFrame, membership: DataFrame) -> DataFrame:
    """Keep rows whose security is a member of any index on the row's date."""
    return with_membership_periods(df, membership, how="left_semi")


def may_be_member(membership: DataFrame, start: DateLike, end: DateLike) -> Column:
    """Build a Bloom filter predicate on security and year for members from ``start`` to ``end``.

    False positives are rare, so applying it to the price scan drops most non-member rows before
    any shuffle, even when the membership table is too large to broadcast.
    """
    clipped_bounds = {
        START: F.greatest(START, date_literal(start)),
        END: F.least(END, date_literal(end)),
    }
    intervals = membership.dropna(subset=[START, END]).withColumns(clipped_bounds)
    member_years = split_by_year(intervals, START, END).select("permno", "year")
    return might_match(member_years, ["permno", F.year("date")], member_years.count())


def members_on(membership: DataFrame, as_of_dates: Sequence[DateLike]) -> DataFrame:
    """Return the memberships active on each date, ranked within each index by start, then end."""
    active = spells_as_of(membership, as_of_dates, START, END)
    return with_ranks(active, ["as_of", "indno"], [START, END], "sort_rank")


def membership_history(membership: DataFrame) -> DataFrame:
    """Number each security's membership periods per index, with the gap in days before each."""
    member_window = series_window("indno", "permno", date=START)
    return stays(membership, ["indno"]).select(
        "indno",
        "permno",
        F.col(START).alias("added_on"),
        F.col(END).alias("last_day"),
        F.row_number().over(member_window).alias("stay_number"),
        (F.datediff(START, F.lag(END).over(member_window)) - 1).alias("days_out"),
    )


def member_market_cap(
    panel: DataFrame, membership: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the members' total adjusted cap and count per panel date, or 0 if there are none."""
    totals = (
        with_membership_periods(panel, membership, by)
        .groupBy(*by, "date")
        .agg(
            stats.total(F.when(in_membership_period(), F.col("market_cap"))).alias(
                "index_market_cap"
            ),
            F.count_if(in_membership_period()).alias("n_constituents"),
        )
    )
    return densify_by_index(totals, membership, by).fillna(0)


def densify_by_index(
    totals: DataFrame,
    membership: DataFrame,
    by: Sequence[str],
    axis: Sequence[str] = ("date",),
) -> DataFrame:
    """Return a row for every index and ``axis`` value in ``totals``, filling gaps with nulls.

    ``totals`` must still include the non-member rows, whose index key is null. The axis values
    are attached to each index as a single array, whose size is bounded by the calendar.
    """
    if not by:
        return totals
    totals = materialize(totals)
    axis_values = totals.agg(F.collect_set(F.struct(*axis))).scalar()
    indices = membership.select(*by).distinct().withColumn("_points", axis_values)
    return indices.select(*by, F.inline("_points")).join(totals, [*by, *axis], "left")

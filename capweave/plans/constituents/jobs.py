"""Jobs that list index members and portfolio holdings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from capweave.functions.dates import DateLike
from capweave.indices import holdings, membership
from capweave.plans import inputs
from capweave.plans.inputs import EXTRACT_END, INDEX_START


def members_as_of(
    spark: SparkSession,
    source_dir: str,
    days: Sequence[DateLike] = ("2019-03-01", "2019-04-01"),
) -> DataFrame:
    """List every index's members as of the given days, ranked by membership start and end date.

    One row per day and active spell, including duplicates. Tied spells share a ``sort_rank``.
    """
    return membership.members_on(inputs.membership(spark, source_dir), days)


def membership_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive each index's additions, removals and re-entries from the raw membership spells.

    One row per continuous membership interval. Overlapping or adjacent spells are merged, so a
    relabelled spell is not mistaken for a removal and an addition.
    """
    return membership.membership_history(inputs.membership(spark, source_dir))


def member_weights(
    spark: SparkSession,
    source_dir: str,
    start: DateLike = INDEX_START,
    end: DateLike = EXTRACT_END,
) -> DataFrame:
    """Compute each member's market-cap weight at every month end.

    One row per member and date. The non-null weights for each date sum to 1.
    """
    return holdings.member_weights(
        *inputs.load_member_inputs(spark, source_dir, start, end)
    )


def capped_member_weights(
    spark: SparkSession,
    source_dir: str,
    start: DateLike = INDEX_START,
    end: DateLike = EXTRACT_END,
    multiple: float = 3.0,
) -> DataFrame:
    """Cap each member's weight at a multiple of the equal weight and redistribute the excess.

    One row per member with a positive weight. Members below the cap keep their relative weights, as
    in the capped indices tracked by funds with concentration limits.
    """
    return holdings.capped_weights(
        member_weights(spark, source_dir, start, end), multiple
    )


def held_portfolio_weights(
    spark: SparkSession,
    source_dir: str,
    start: DateLike = INDEX_START,
    end: DateLike = EXTRACT_END,
) -> DataFrame:
    """List the quarterly portfolio's month-end holdings and the rebalance that set them.

    One row per date and holding. Index additions and removals take effect at the next rebalance.
    """
    return holdings.held_weights(
        *inputs.load_index_inputs(spark, source_dir, start, end)
    )


def rebalance_turnover(
    spark: SparkSession,
    source_dir: str,
    start: DateLike = INDEX_START,
    end: DateLike = EXTRACT_END,
) -> DataFrame:
    """Report the turnover at each rebalance, by number of securities and by weight.

    One row per rebalance, excluding the first. ``turnover`` is the one-way fraction traded.
    """
    return holdings.turnover(*inputs.load_index_inputs(spark, source_dir, start, end))


def index_return_attribution(
    spark: SparkSession,
    source_dir: str,
    start: DateLike = INDEX_START,
    end: DateLike = EXTRACT_END,
) -> DataFrame:
    """Attribute each year's portfolio return to the securities that were held.

    One row per year and security. Contributions are not compounded, so each year's total equals the
    sum of its monthly returns.
    """
    return holdings.return_attribution(
        *inputs.load_index_inputs(spark, source_dir, start, end)
    )

"""Jobs that derive index levels from divisors, and divisors from changes in the index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from capweave.functions.dates import DateLike
from capweave.indices import divisor
from capweave.indices.announced_actions import announced_adjustments
from capweave.indices.corporate_actions import (
    SPECIAL_DIVIDEND_YIELD,
    divisor_adjustments,
)
from capweave.plans import inputs
from capweave.plans.inputs import EXTRACT_END, INDEX_START
from capweave.sources.schemas import CORPORATE_ACTIONS
from capweave.sources.tables import empty_table, read_source, table_names


def divisor_index_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute index levels by the official method: free-float market cap / published divisor.

    One row per published divisor. Members of every share type are included.
    """
    divisors_df = read_source(spark, source_dir, "divisors")
    return divisor.published_levels(_load_constituents(spark, source_dir), divisors_df)


def chained_divisor(
    spark: SparkSession,
    source_dir: str,
    start: DateLike = INDEX_START,
    end: DateLike = EXTRACT_END,
) -> DataFrame:
    """Maintain a divisor so that additions, removals and share changes do not affect the level.

    One row per panel date. The level starts at 100 and tracks the adjusted prices of the
    securities that were members on both the current and the previous date.
    """
    return divisor.chained_levels(
        *inputs.load_index_inputs(spark, source_dir, start, end)
    )


def corporate_action_divisor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Adjust the published divisor for each split, special dividend, spin-off and member change.

    One row per published divisor, security and action up to the next published divisor, with the
    divisor before and after. This is the divisor's audit trail; see ``indices.announced_actions``.
    """
    return announced_adjustments(
        read_source(spark, source_dir, "msf"),
        inputs.membership(spark, source_dir),
        read_source(spark, source_dir, "float_factors"),
        read_source(spark, source_dir, "divisors"),
        read_source(spark, source_dir, "corporate_actions"),
    )


def inferred_divisor_journal(
    spark: SparkSession, source_dir: str, special_yield: float = SPECIAL_DIVIDEND_YIELD
) -> DataFrame:
    """Adjust the published divisor for corporate actions inferred from prices, announced or not.

    One row per index, date, security and action, with the divisor before and after. Share issues
    and suspensions are included; see ``indices.corporate_actions`` for the rules. Announcements are
    used if ``source_dir`` has a ``corporate_actions`` table.
    """
    if "corporate_actions" in table_names(spark, source_dir):
        announcements_df = read_source(spark, source_dir, "corporate_actions")
    else:
        announcements_df = empty_table(spark, CORPORATE_ACTIONS)
    divisors_df = read_source(spark, source_dir, "divisors")
    return divisor_adjustments(
        _load_constituents(spark, source_dir),
        divisors_df,
        announcements_df,
        special_yield,
    )


def _load_constituents(spark: SparkSession, source_dir: str) -> DataFrame:
    return divisor.float_constituents(
        read_source(spark, source_dir, "msf"),
        inputs.membership(spark, source_dir),
        read_source(spark, source_dir, "float_factors"),
    )

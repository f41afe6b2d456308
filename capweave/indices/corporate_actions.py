"""Adjust a published index divisor for corporate actions and membership changes.

The divisor offsets any change in index market value that is not an investment return. Each change
is valued at the previous close and adjusts the divisor by ``change in value / index level``.
Actions are inferred from consecutive month-end price rows, with announcements as a fallback for
actions that the price data does not show.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capweave.functions.columns import record, explode_structs
from capweave.functions.series import series_window
from capweave.indices.divisor import published_levels
from capweave.indices.membership import END, START
from capweave.operators.joins import broadcast_by_date
from capweave.operators.ordering import with_running_totals
from capweave.sources.scratch import materialize

SPECIAL_DIVIDEND_YIELD = 0.02


class Action(NamedTuple):
    """SQL expressions for an action's condition and its market cap change.

    Both are evaluated on the output of ``_compare_adjacent_rows``. An action occurs between the
    previous date and the row's date or, if ``afterwards`` is set, between that date and the next.
    """

    applies: str
    cap_change: str
    afterwards: bool = False


def _ratio_changed_sql(ratio: str) -> str:
    return f"continues AND abs({ratio} - 1) > 1e-9"


# For a continuing member, actions apply in this order, each to the value left by the previous one.
ACTIONS = {
    "split": Action(
        f"{_ratio_changed_sql('split_ratio')} OR {_ratio_changed_sql('announced_split')}",
        "0D",
    ),
    "spin_off": Action(
        _ratio_changed_sql("retained"), "old.float_cap * (retained - 1)"
    ),
    "special_dividend": Action(
        "continues AND paid_out > 0", "-old.float_cap * retained * paid_out"
    ),
    "share_change": Action(
        _ratio_changed_sql("issued"),
        "old.float_cap * retained * (1 - paid_out) * (issued - 1)",
    ),
    "addition": Action(f"NOT continues AND {START} > date_before", "cap_before_return"),
    "resumption": Action(
        f"NOT continues AND {START} <= date_before", "cap_before_return"
    ),
    "removal": Action(
        f"NOT carries_on AND {END} < date_after", "-float_cap", afterwards=True
    ),
    "suspension": Action(
        f"NOT carries_on AND {END} >= date_after", "-float_cap", afterwards=True
    ),
}


def divisor_adjustments(
    constituents: DataFrame,
    divisors: DataFrame,
    announcements: DataFrame,
    special_yield: float = SPECIAL_DIVIDEND_YIELD,
) -> DataFrame:
    """Return one divisor adjustment per index, date, security and ``action``.

    ``constituents`` is the output of ``divisor.float_constituents``. Each month's close is the date
    with the most priced constituents; rows on other dates are ignored. Adjustments start from the
    divisor published for the previous close, and ``cap_change`` is the action's effect on the
    free-float cap at that close. They apply in order of security and action, and each preserves
    ``index_level``. Divisors and level are null if the previous close lacks a positive divisor
    and level.

    * ``split``: the share factor changed, or a split was announced. The divisor is unchanged.
    * ``spin_off``: the price and share factors changed by different ratios or, failing that, a
      spin-off value was announced.
    * ``special_dividend``: one was announced, or else the month's yield reached ``special_yield``.
    * ``share_change``: shares were issued or bought back.
    * ``addition``, ``removal``: a membership period started or ended.
    * ``suspension``, ``resumption``: a member's cap became unavailable, or available again.
    """
    input_columns = (
        "float_cap",
        "prc",
        "ret",
        "retx",
        "shrout",
        "cfacshr",
        "cfacpr",
        START,
        END,
    )
    prices = materialize(constituents.select("indno", "permno", "date", *input_columns))
    members = prices.filter("float_cap > 0")
    calendar = _monthly_closes(prices)
    levels = published_levels(members, divisors).filter(
        "divisor > 0 AND index_level > 0"
    )
    opening_levels = levels.selectExpr(
        "indno", "caldt AS previous_date", "divisor", "index_level"
    )

    closing_rows = members.join(broadcast_by_date(calendar), "date")
    enriched = closing_rows.join(
        _aggregate_announcements(announcements, calendar), ["permno", "date"], "left"
    )
    actions = _find_actions(_compare_adjacent_rows(enriched, special_yield))
    entries = actions.join(
        materialize(opening_levels), ["indno", "previous_date"], "left"
    )
    deltas = materialize(entries.withColumn("step", F.expr("cap_change / index_level")))
    adjustments = with_running_totals(
        deltas, ["indno", "date"], ["permno", "action"], {"moved": "step"}
    )
    return adjustments.selectExpr(
        "indno",
        "date",
        "permno",
        "action",
        "cap_change",
        "index_level",
        "divisor + (moved - step) AS divisor_before",
        "divisor + moved AS divisor_after",
    )


def _monthly_closes(members: DataFrame) -> DataFrame:
    """Return each month's closing ``date`` and the adjacent ``date_before`` and ``date_after``."""
    counts = members.groupBy("date").count()
    most_frequent_date = F.max_by("date", record(rows="count", date="date")).alias(
        "date"
    )
    closes = (
        counts.groupBy(F.trunc("date", "month")).agg(most_frequent_date).select("date")
    )
    date_window = series_window()
    return closes.withColumns(
        {
            "date_before": F.lag("date").over(date_window),
            "date_after": F.lead("date").over(date_window),
        }
    )


def _aggregate_announcements(
    announcements: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Aggregate announcements effective since the previous close, by security and closing date.

    Amounts are per share held at the previous close. Duplicates and announcements without a date
    or a positive ratio or amount are dropped.
    """
    value = F.expr("IF(kind = 'split', ratio, amount)")
    normalized = announcements.withColumn("kind", F.lower(F.trim("kind")))
    valid = normalized.filter(
        F.col("kind").isin("split", "spinoff", "special_dividend") & (value > 0)
    )
    daily = (
        valid.distinct()
        .groupBy("permno", "exdt")
        .agg(
            F.product(F.expr("IF(kind = 'split', ratio, 1)")).alias("ratio"),
            F.expr("sum(amount) FILTER (WHERE kind = 'spinoff') AS spun_off"),
            F.expr("sum(amount) FILTER (WHERE kind = 'special_dividend') AS paid"),
        )
    )
    close_lookup = calendar.selectExpr(
        "date", "explode(sequence(date_before + 1, date)) AS exdt"
    )
    cumulative_split = F.product("ratio").over(
        Window.partitionBy("permno", "date").orderBy("exdt")
    )
    joined = daily.join(broadcast_by_date(close_lookup, "exdt"), "exdt").withColumn(
        "shares", cumulative_split
    )
    return joined.groupBy("permno", "date").agg(
        F.product("ratio").alias("announced_split"),
        F.expr("sum(spun_off * shares) AS announced_spin_off"),
        F.expr("sum(paid * shares) AS announced_payout"),
    )


def _compare_adjacent_rows(members: DataFrame, min_yield: float) -> DataFrame:
    """Compare each member's row with its previous and next rows.

    Missing adjustment factors are treated as unchanged. Payouts are capped at the remaining value.
    """
    member_window = series_window("indno", "permno")
    state = F.struct("date", "float_cap", "prc", "shrout", "cfacshr", "cfacpr")
    with_adjacent = members.withColumns(
        {
            "old": F.lag(state).over(member_window),
            "next_date": F.lead("date").over(member_window),
        }
    )
    return with_adjacent.selectExpr(
        "*",
        "(old.date = date_before) IS TRUE AS continues",
        "next_date <=> date_after AS carries_on",
        "coalesce(try_divide(nullif(old.cfacshr, 0), cfacshr), 1) AS share_ratio",
        "coalesce(try_divide(nullif(old.cfacpr, 0), cfacpr), share_ratio) AS price_ratio",
        "shrout / old.shrout AS grown",
        f"""IF(
            NOT ({_ratio_changed_sql("share_ratio")}) AND abs(ln(grown / announced_split)) < abs(ln(grown)),
            announced_split, share_ratio
        ) AS split_ratio""",
        f"""IF(
            {_ratio_changed_sql("share_ratio / price_ratio")} OR announced_spin_off IS NULL,
            share_ratio / price_ratio, greatest(1 - announced_spin_off / abs(old.prc), 0)
        ) AS retained""",
        f"""CASE
            WHEN announced_payout > 0
                THEN least(try_divide(announced_payout, abs(old.prc) * retained), 1)
            WHEN ret - retx >= {float(min_yield)!r}D THEN ret - retx
            ELSE 0
        END AS paid_out""",
        "grown / split_ratio AS issued",
        "float_cap / IF(retx > -1, 1 + retx, 1) AS cap_before_return",
    )


def _find_actions(compared: DataFrame) -> DataFrame:
    entries = []
    for name, action in ACTIONS.items():
        start_col, end_col = (
            ("date", "date_after") if action.afterwards else ("date_before", "date")
        )
        entry = f"""struct(
            {start_col} AS previous_date, {end_col} AS date,
            IF({action.applies}, '{name}', NULL) AS action, {action.cap_change} AS cap_change
        )"""
        entries.append(F.expr(entry))
    return compared.select("indno", "permno", explode_structs(entries)).dropna(
        subset="action"
    )

"""Date parsing and calendar helpers. Timestamps are truncated to dates; no time zone applies."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from capweave.functions.columns import ColumnOrName, as_column

DateLike = dt.date | str

QUARTER_END_MONTHS = (3, 6, 9, 12)

# Year, month and day separated by either hyphens or slashes, with optional surrounding spaces.
_DATE_PATTERN = r"\A *(?!0000)[0-9]{4}([-/])[0-9]{1,2}\1[0-9]{1,2} *\z"


def as_date(day: DateLike) -> dt.date:
    """Convert an ISO date string to a date; return a date unchanged."""
    return dt.date.fromisoformat(day) if isinstance(day, str) else day


def subtract_month(day: DateLike) -> dt.date:
    """Return the same day of the previous month, clamped to that month's last day."""
    day = as_date(day)
    previous_month_end = day.replace(day=1) - dt.timedelta(days=1)
    return previous_month_end.replace(day=min(day.day, previous_month_end.day))


def date_literal(day: DateLike) -> Column:
    """Return a literal date column."""
    return F.lit(as_date(day))


def in_date_range(
    date: ColumnOrName, start: DateLike | None, end: DateLike | None
) -> Column:
    """Return true from ``start`` to ``end``, inclusive. None leaves that side unbounded."""
    date = as_column(date)
    start_condition = F.lit(True) if start is None else date >= date_literal(start)
    return (
        start_condition
        if end is None
        else start_condition & (date <= date_literal(end))
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse dates like ``1990-01-31`` or ``1990/1/1``; null for other formats or invalid dates."""
    text = as_column(text)
    return F.when(
        text.rlike(_DATE_PATTERN), F.translate(text, "/", "-").try_cast("date")
    )


def format_date(time: ColumnOrName) -> Column:
    """Format a date or timestamp as ``yyyy-MM-dd``."""
    return F.to_date(time).cast("string")


def month_start(time: ColumnOrName) -> Column:
    """Return the first calendar day of the month."""
    return F.trunc(F.to_date(time), "month")


def month_end(time: ColumnOrName) -> Column:
    """Return the last calendar day of the month."""
    return F.last_day(F.to_date(time))


def quarter_start(time: ColumnOrName) -> Column:
    """Return the first calendar day of the quarter."""
    return F.trunc(F.to_date(time), "quarter")


def quarter_end(time: ColumnOrName) -> Column:
    """Return the last calendar day of the quarter."""
    return F.date_sub(next_quarter_start(time), 1)


def previous_quarter_end(time: ColumnOrName) -> Column:
    """Return the last day of the previous quarter, even if the input is itself a quarter end."""
    return F.date_sub(quarter_start(time), 1)


def next_quarter_start(time: ColumnOrName) -> Column:
    """Return the first calendar day of the next quarter."""
    return F.add_months(quarter_start(time), 3)


def is_rebalance_month(
    time: ColumnOrName, months: Sequence[int] = QUARTER_END_MONTHS
) -> Column:
    """Return true if the date falls in one of the rebalance ``months`` (1-12)."""
    return F.month(time).isin(*months)

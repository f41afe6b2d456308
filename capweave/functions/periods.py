"""Calendar periods as consecutive integer ordinals.

With ordinals, lagging by n periods is a subtraction and needs no date spine.
Frequencies use pandas offset aliases:

======================  ==========================================================
``D``, ``W``            days; Monday-to-Sunday weeks, labelled by their Sunday
``B``                   weekdays; weekends roll back to Friday; no holiday calendar
``ME``, ``QE``, ``YE``  months, quarters and years, labelled by their last day
``MS``, ``QS``, ``YS``  the same, labelled by their first day
``BME``, ``BMS``, ...   the same, ending on the last or starting on the first weekday
``h`` to ``us``         hours, minutes, seconds, milli- and microseconds, labelled by start time
======================  ==========================================================
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column
from pyspark.sql import functions as F

from capweave.functions.columns import ColumnOrName, as_column

_FRIDAY = 4
_MINUTE = 60_000_000
_DAYS_FROM_MONDAY_TO_EPOCH = 3


def _floor_div(number: Column, divisor: int) -> Column:
    return number if divisor == 1 else F.floor(number / divisor)


def _day_number(time: Column) -> Column:
    return F.unix_date(time.cast("date"))


def _date_from_day_number(day_number: Column) -> Column:
    return F.date_from_unix_date(day_number.cast("int"))


class _Frequency(Protocol):
    def ordinal(self, time: Column) -> Column: ...

    def label(self, ordinal: Column) -> Column: ...


class _Days:
    def ordinal(self, time: Column) -> Column:
        return _day_number(time)

    def label(self, ordinal: Column) -> Column:
        return _date_from_day_number(ordinal)


class _Weeks:
    def ordinal(self, time: Column) -> Column:
        return _floor_div(_day_number(time) + _DAYS_FROM_MONDAY_TO_EPOCH, 7)

    def label(self, ordinal: Column) -> Column:
        return _date_from_day_number(ordinal * 7 + 6 - _DAYS_FROM_MONDAY_TO_EPOCH)


class _Weekdays:
    def ordinal(self, time: Column) -> Column:
        return _Weeks().ordinal(time) * 5 + F.least(F.weekday(time), F.lit(_FRIDAY))

    def label(self, ordinal: Column) -> Column:
        return _date_from_day_number(
            ordinal + _floor_div(ordinal, 5) * 2 - _DAYS_FROM_MONDAY_TO_EPOCH
        )


@dataclass(frozen=True)
class _Months:
    length: int
    at_end: bool

    def ordinal(self, time: Column) -> Column:
        return _floor_div(F.year(time) * 12 + F.month(time) - 1, self.length)

    def label(self, ordinal: Column) -> Column:
        month_ordinal = ordinal * self.length + (self.length - 1 if self.at_end else 0)
        first_day = F.add_months(
            F.expr("DATE '1970-01-01'"), (month_ordinal - 1970 * 12).cast("int")
        )
        return F.last_day(first_day) if self.at_end else first_day


@dataclass(frozen=True)
class _BusinessMonths:
    calendar: _Months

    def ordinal(self, time: Column) -> Column:
        ordinal = self.calendar.ordinal(time)
        if self.calendar.at_end:
            return ordinal + (F.to_date(time) > self.label(ordinal)).cast("int")
        return ordinal - (F.to_date(time) < self.label(ordinal)).cast("int")

    def label(self, ordinal: Column) -> Column:
        day = self.calendar.label(ordinal)
        weekday = F.weekday(day)
        days_to_weekday = (_FRIDAY if self.calendar.at_end else 7) - weekday
        return F.date_add(day, F.when(weekday > _FRIDAY, days_to_weekday).otherwise(0))


@dataclass(frozen=True)
class _FixedInterval:
    microseconds: int

    def ordinal(self, time: Column) -> Column:
        time = time.cast("timestamp_ntz")
        epoch_minutes = (
            _day_number(time).cast("long") * 24 + F.hour(time)
        ) * 60 + F.minute(time)
        if self.microseconds >= _MINUTE:
            return _floor_div(epoch_minutes, self.microseconds // _MINUTE)
        micros_of_minute = (F.date_part(F.lit("SECOND"), time) * 1_000_000).cast("long")
        return epoch_minutes * (_MINUTE // self.microseconds) + _floor_div(
            micros_of_minute, self.microseconds
        )

    def label(self, ordinal: Column) -> Column:
        interval = F.expr(f"INTERVAL {self.microseconds} MICROSECONDS")
        return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + interval * ordinal


_FREQUENCIES: dict[tuple[str, ...], _Frequency] = {
    ("D",): _Days(),
    ("B",): _Weekdays(),
    ("W",): _Weeks(),
    ("ME", "M"): _Months(1, at_end=True),
    ("MS",): _Months(1, at_end=False),
    ("QE", "Q"): _Months(3, at_end=True),
    ("QS",): _Months(3, at_end=False),
    ("YE", "Y", "A"): _Months(12, at_end=True),
    ("YS", "AS"): _Months(12, at_end=False),
    ("BME", "BM"): _BusinessMonths(_Months(1, at_end=True)),
    ("BMS",): _BusinessMonths(_Months(1, at_end=False)),
    ("BQE", "BQ"): _BusinessMonths(_Months(3, at_end=True)),
    ("BQS",): _BusinessMonths(_Months(3, at_end=False)),
    ("BYE", "BY", "BA"): _BusinessMonths(_Months(12, at_end=True)),
    ("BYS", "BAS"): _BusinessMonths(_Months(12, at_end=False)),
    ("h", "H"): _FixedInterval(60 * _MINUTE),
    ("min", "T"): _FixedInterval(_MINUTE),
    ("s", "S"): _FixedInterval(1_000_000),
    ("ms", "L"): _FixedInterval(1_000),
    ("us", "U"): _FixedInterval(1),
}
_FREQUENCY_BY_ALIAS = {
    alias: frequency for aliases, frequency in _FREQUENCIES.items() for alias in aliases
}


def _get_frequency(alias: str) -> _Frequency:
    if alias not in _FREQUENCY_BY_ALIAS:
        raise ValueError(
            f"unknown frequency {alias!r}; choose from {', '.join(_FREQUENCY_BY_ALIAS)}"
        )
    return _FREQUENCY_BY_ALIAS[alias]


def period_ordinal(time: ColumnOrName, freq: str) -> Column:
    """Return the period ordinal for a date or timestamp; consecutive periods differ by one."""
    return _get_frequency(freq).ordinal(as_column(time)).cast("long")


def period_label(ordinal: ColumnOrName, freq: str) -> Column:
    """Return the label date for a period ordinal, or the start timestamp for intraday periods."""
    return _get_frequency(freq).label(as_column(ordinal))


def first_day_of_month(ordinal: int) -> dt.date:
    """Return the first day of the month with the given ordinal."""
    year, month = divmod(ordinal, 12)
    return dt.date(year, month + 1, 1)

"""Window expressions for time series.

A series has at most one row per date, so its partition size is bounded by the number of dates at
any table size, and a plain window is safe. Use ``operators.ordering`` for unbounded groups.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from capweave.functions.columns import ColumnOrName, as_column


def series_window(*id_cols: str, date: str = "date") -> WindowSpec:
    """Return a date-ordered window partitioned by ``id_cols``, or a global one if none are given."""
    return Window.partitionBy(*id_cols).orderBy(date)


def so_far(window: WindowSpec) -> WindowSpec:
    """Return an expanding frame from the first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    """Return a frame of all rows preceding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def whole(window: WindowSpec) -> WindowSpec:
    """Return an unbounded frame, still ordered to share the other frames' sort and operator."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def is_first(window: WindowSpec) -> Column:
    """Return true for the first row of each series."""
    return F.row_number().over(window) == 1


def null_first_row(value: ColumnOrName, window: WindowSpec) -> Column:
    """Set the value to null on the first row, which has no prior period to compare against."""
    return F.when(~is_first(window), as_column(value))


def pct_change(value: ColumnOrName, window: WindowSpec) -> Column:
    """Compute the fractional change from the previous row, forward-filling nulls."""
    previous_value = F.last(value, ignorenulls=True).over(before(window))
    return F.try_divide(F.coalesce(value, previous_value), previous_value) - 1


def growth(ret: ColumnOrName, window: WindowSpec) -> Column:
    """Compute the cumulative product of ``1 + ret``. Nulls stay null and later rows skip them.

    Uses a direct product rather than a sum of logarithms, which would drop a return of -1.
    """
    ret = as_column(ret)
    return F.when(ret.isNotNull(), F.product(ret + 1).over(so_far(window)))


def rebase(value: ColumnOrName, base: ColumnOrName, window: WindowSpec) -> Column:
    """Rescale the series so that it starts at the first value of ``base``."""
    frame = so_far(window)
    return F.try_divide(value, F.first(value).over(frame)) * F.first(base).over(frame)


def level_from_returns(
    ret: ColumnOrName, base: ColumnOrName, window: WindowSpec
) -> Column:
    """Return the initial ``base`` on the first row, scaled by cumulative growth on later rows."""
    growth_factor = F.when(is_first(window), 1.0).otherwise(growth(ret, window))
    return F.first(base).over(so_far(window)) * growth_factor


def rolling_count(value: ColumnOrName, window: WindowSpec, window_size: int) -> Column:
    """Count the non-null values in the trailing ``window_size`` rows."""
    return F.count(value).over(_trailing_window(window, window_size))


def rolling_mean(
    value: ColumnOrName,
    window: WindowSpec,
    window_size: int,
    min_count: int | None = None,
) -> Column:
    """Average the last ``window_size`` rows; null unless ``min_count`` (default: all) are non-null."""
    required_count = window_size if min_count is None else min_count
    if not 0 <= required_count <= window_size:
        raise ValueError(
            f"min_count must lie between 0 and {window_size}, not {required_count}"
        )
    has_min_count = rolling_count(value, window, window_size) >= required_count
    return F.when(
        has_min_count, F.avg(value).over(_trailing_window(window, window_size))
    )


def _trailing_window(window: WindowSpec, window_size: int) -> WindowSpec:
    if window_size < 1:
        raise ValueError(f"a window needs at least one row, not {window_size}")
    return window.rowsBetween(1 - window_size, Window.currentRow)

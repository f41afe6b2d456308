"""Lags, resampling and calendar grids for panels with gaps.

``freq`` is one of the aliases in ``functions.periods``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from capweave.functions.columns import ColumnOrName, all_not_null, as_column
from capweave.functions.periods import period_label, period_ordinal
from capweave.functions.series import is_first
from capweave.operators.checks import assert_unique_dates


def lag_name(column: str, lags: int, prefix: str = "L") -> str:
    """Return the name of a lagged column, such as ``L1_prc``."""
    return f"{prefix}{lags}_{column}"


def last_non_null(value: ColumnOrName, *order_by: str) -> Column:
    """Return an aggregate expression for the latest non-null value."""
    value = as_column(value)
    sort_key = F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)
    return F.max_by(value, F.when(value.isNotNull(), sort_key))


def with_row_lags(
    df: DataFrame,
    columns: Sequence[str],
    ids: Sequence[str],
    order_by: Sequence[str],
    lags: Sequence[int] = (1,),
    prefix: str = "L",
) -> DataFrame:
    """Add row-based lags of each column, ignoring calendar gaps. A negative lag is a lead."""
    window = Window.partitionBy(*ids).orderBy(*order_by)
    has_ids = all_not_null(ids)
    return df.withColumns(
        {
            lag_name(column, n, prefix): F.when(has_ids, F.lag(column, n).over(window))
            for n in lags
            for column in columns
        }
    )


def value_periods_ago(
    value: ColumnOrName,
    ids: Sequence[str],
    period: str,
    date: str = "date",
    lags: int = 1,
) -> Column:
    """Return the last non-null value from exactly ``lags`` periods earlier, or null if none exists.

    ``period`` names a column of period ordinals. Unlike ``with_calendar_lag``, this adds no rows
    and needs no shuffle if the input is already partitioned by ``ids``.
    """
    lag_window = Window.partitionBy(*ids).orderBy(period).rangeBetween(-lags, -lags)
    return last_non_null(value, date).over(lag_window)


def with_calendar_lag(
    df: DataFrame,
    column: str,
    ids: Sequence[str],
    freq: str,
    date: str = "date",
    lags: int = 1,
    prefix: str = "L",
    align: Literal["period", "label"] = "period",
    span: DataFrame | None = None,
) -> DataFrame:
    """Add a column's last non-null value from exactly ``lags`` periods earlier.

    Dates must be unique per id. If a lagged value falls in a period with no row, a row is inserted,
    dated with the period label and flagged as ``added``, but only within the periods covered by
    ``span`` (``df`` by default). Rows with a null id or date, or with neither a value nor a lag,
    are dropped. ``align="label"`` also drops rows whose date differs from their period label, so
    that the result lies on a regular grid.
    """
    if align not in ("period", "label"):
        raise ValueError(f"align must be 'period' or 'label', not {align!r}")
    min_period, max_period = _period_bounds(df if span is None else span, date, freq)
    lag = _CalendarLag(
        column=column,
        name=lag_name(column, lags, prefix),
        ids=ids,
        date=date,
        lags=lags,
        label=lambda period: period_label(period, freq).cast(df.schema[date].dataType),
        in_span=lambda period: (
            period <= max_period if lags >= 0 else period >= min_period
        ),
    )
    keep_row = (
        F.col(date) == lag.label(F.col("_period")) if align == "label" else F.lit(True)
    )
    valid_df = df.filter(all_not_null([*ids, date])).withColumn(
        "_period", period_ordinal(date, freq)
    )
    is_date_type = isinstance(df.schema[date].dataType, DateType)
    lagged_df = (
        lag.by_window(valid_df, keep_row)
        if is_date_type
        else lag.by_join(valid_df, keep_row)
    )
    result_df = lagged_df.dropna(how="all", subset=[column, lag.name])
    return result_df.select(*df.columns, lag.name, "added")


@dataclass(frozen=True)
class _CalendarLag:
    """Window and join implementations of a calendar lag. Both require a ``_period`` column."""

    column: str
    name: str
    ids: Sequence[str]
    date: str
    lags: int
    label: Callable[[Column], Column]
    in_span: Callable[[Column], Column]

    def by_window(self, df: DataFrame, keep_row: Column) -> DataFrame:
        """Lag with one shuffle by id. A period's last non-null row emits any missing target row."""
        value = F.col(self.column)
        date = F.col(self.date)
        target_period = F.col("_period") + self.lags
        window = Window.partitionBy(*self.ids).orderBy("_period")
        last_value_date = F.max(F.when(value.isNotNull(), date)).over(
            window.rangeBetween(0, 0)
        )
        target_row_count = F.count_if(keep_row).over(
            window.rangeBetween(self.lags, self.lags)
        )
        lagged_df = assert_unique_dates(df, self.ids, self.date, "_period").withColumns(
            {
                self.name: value_periods_ago(
                    value, self.ids, "_period", self.date, self.lags
                ),
                "_unreceived": (date == last_value_date) & (target_row_count == 0),
            }
        )
        needs_new_row = F.col("_unreceived") & self.in_span(target_period)
        added_flags = F.when(needs_new_row, F.lit([False, True])).otherwise(
            F.lit([False])
        )
        is_added = F.col("added")
        non_id_columns = [name for name in df.columns if name not in self.ids]
        updates = {name: F.when(~is_added, F.col(name)) for name in non_id_columns}
        updates[self.date] = F.when(is_added, self.label(target_period)).otherwise(date)
        updates[self.name] = F.when(is_added, value).otherwise(F.col(self.name))
        exploded_df = lagged_df.withColumn("added", F.explode(added_flags))
        return exploded_df.filter(is_added | keep_row).withColumns(updates)

    def by_join(self, df: DataFrame, keep_row: Column) -> DataFrame:
        """Lag with two shuffles by id and period, since timestamps allow unbounded rows per id."""
        shifted_df = (
            df.dropna(subset=self.column)
            .groupBy(*self.ids, (F.col("_period") + self.lags).alias("_period"))
            .agg(F.max_by(self.column, self.date).alias(self.name))
            .filter(self.in_span(F.col("_period")))
        )
        joined_df = df.filter(keep_row).join(shifted_df, [*self.ids, "_period"], "full")
        filled_date = F.coalesce(self.date, self.label(F.col("_period")))
        return joined_df.withColumns(
            {self.date: filled_date, "added": F.isnull(self.date)}
        )


def resample_last(
    df: DataFrame,
    columns: Sequence[str],
    ids: Sequence[str],
    freq: str,
    time: str = "date",
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Return each column's last non-null value per id and period; ``time`` is the period label."""
    resampled_df = _last_per_period(df, columns, ids, freq, time, tie_break)
    return resampled_df.select(
        *ids, period_label("_period", freq).alias(time), *columns
    )


def resample_last_nested(
    df: DataFrame,
    column: str,
    ids: Sequence[str],
    freqs: Mapping[str, str],
    time: str,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Apply ``resample_last`` at each named frequency, keyed by ``frequency`` and ``period_label``.

    The first frequency's periods must nest within those of all the others. Only that frequency is
    aggregated from the input; each coarser period reuses the last resampled value it contains.
    """
    finest_freq = next(iter(freqs.values()))
    resampled_df = resample_last(
        df.dropna(subset=column), [column], ids, finest_freq, time, tie_break
    )
    with_next_df = resampled_df.withColumn(
        "_next", F.lead(time).over(Window.partitionBy(*ids).orderBy(time))
    )

    def label_if_last_in_period(freq: str) -> Column:
        period = period_ordinal(time, freq)
        is_last_in_period = ~period.eqNullSafe(period_ordinal("_next", freq))
        return F.when(
            is_last_in_period, period_label(period, freq).cast("timestamp_ntz")
        )

    labelled_df = with_next_df.withColumn(
        "_labels", F.array(*map(label_if_last_in_period, freqs.values()))
    )
    # With a plain explode, Spark would recompute the labels to check whether the array is empty.
    exploded_labels = F.posexplode_outer("_labels").alias("frequency", "period_label")
    periods_df = labelled_df.select(*ids, exploded_labels, column)
    freq_name = F.get(F.lit(list(freqs)), "frequency")
    return periods_df.filter("period_label IS NOT NULL").withColumn(
        "frequency", freq_name
    )


def fill_calendar_grid(
    df: DataFrame,
    columns: Sequence[str],
    ids: Sequence[str],
    freq: str,
    date: str = "date",
) -> DataFrame:
    """Return one row per id and period in the table's date range, with an ``observed`` flag.

    Each observed period generates the missing periods after it, and an id's first period also
    generates those before it, so filling the grid needs no join and the grid is never shuffled.
    """
    min_period, max_period = _period_bounds(df, date, freq)
    window = Window.partitionBy(*ids).orderBy("_period")
    ranges_df = _last_per_period(df, columns, ids, freq, date).withColumns(
        {
            "_from": F.when(is_first(window), min_period).otherwise(F.col("_period")),
            "_to": F.coalesce(F.lead("_period").over(window) - 1, max_period),
        }
    )
    is_observed = F.col("_cell") == F.col("_period")
    return ranges_df.withColumn("_cell", F.explode(F.sequence("_from", "_to"))).select(
        *ids,
        period_label("_cell", freq).alias(date),
        is_observed.alias("observed"),
        *(F.when(is_observed, F.col(name)).alias(name) for name in columns),
    )


def quarter_boundaries(
    df: DataFrame, date: str = "date", extend: bool = True
) -> DataFrame:
    """List each ``quarter_end`` in the table's date range, with ``within_span`` and ``n_rows``.

    With ``extend``, also include the enclosing quarter ends just outside the range.
    """
    by_quarter = df.dropna(subset=date).groupBy(
        period_ordinal(date, "QE").alias("quarter")
    )
    quarter_stats_df = by_quarter.agg(
        F.count("*").alias("n"),
        F.min(date).alias("earliest"),
        F.max(date).alias("latest"),
    )
    span_df = quarter_stats_df.selectExpr(
        "map_from_entries(collect_list(struct(quarter, n))) AS sizes",
        "sequence(min(quarter) - 1, max(quarter)) AS quarters",
        "to_date(min(earliest)) AS earliest",
        "to_date(max(latest)) AS latest",
    )
    quarter_end = period_label("quarter", "QE")
    boundaries_df = span_df.withColumn("quarter", F.explode("quarters")).select(
        quarter_end.alias("quarter_end"),
        quarter_end.between(F.col("earliest"), F.col("latest")).alias("within_span"),
        F.expr("coalesce(sizes[quarter], 0)").alias("n_rows"),
    )
    return boundaries_df if extend else boundaries_df.filter("within_span")


def _last_per_period(
    df: DataFrame,
    columns: Sequence[str],
    ids: Sequence[str],
    freq: str,
    time: str,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    valid_df = df.filter(all_not_null([*ids, time]))
    by_period = valid_df.groupBy(*ids, period_ordinal(time, freq).alias("_period"))
    return by_period.agg(
        *(last_non_null(name, time, *tie_break).alias(name) for name in columns)
    )


def _period_bounds(df: DataFrame, date: str, freq: str) -> tuple[Column, Column]:
    """Return the table's first and last period ordinals as scalar subqueries."""
    min_period, max_period = (
        df.agg(period_ordinal(agg_fn(date), freq)).scalar() for agg_fn in (F.min, F.max)
    )
    return min_period, max_period

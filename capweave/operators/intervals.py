"""Operators for spells: rows valid over an inclusive date range. A null bound matches no dates.

Every join here uses the id as its only equi-join key, so it runs as a hash or sort-merge join, and
consecutive joins on the same id reuse one shuffle of the large table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capweave.functions.columns import (
    ColumnOrName,
    all_of,
    alias_columns,
    record,
    explode_structs,
)
from capweave.functions.dates import DateLike, date_literal, month_end, month_start
from capweave.functions.series import before, so_far


def join_spells(
    df: DataFrame,
    spells: DataFrame,
    on: Sequence[str],
    start: str,
    end: str,
    date: str = "date",
    how: str = "left",
) -> DataFrame:
    """Join each row to the spells of its id that contain its date. Overlaps duplicate the row."""
    renames = {name: f"_spell_{name}" for name in on}
    keys_match = all_of(
        F.col(name) == F.col(spell_key) for name, spell_key in renames.items()
    )
    in_range = F.col(date).between(F.col(start), F.col(end))
    joined = df.join(spells.withColumnsRenamed(renames), keys_match & in_range, how)
    return joined.drop(*renames.values())


def join_same_month(
    df: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    event_date: str,
    date: str = "date",
    how: str = "left",
) -> DataFrame:
    """Join each row to the events with the same id in the same calendar month."""
    months = events.withColumns(
        {"_first": month_start(event_date), "_last": month_end(event_date)}
    )
    return join_spells(df, months, on, "_first", "_last", date, how).drop(
        "_first", "_last"
    )


def spells_as_of(
    spells: DataFrame,
    dates: Sequence[DateLike],
    start: str,
    end: str,
    name: str = "as_of",
) -> DataFrame:
    """Return one row per spell and as-of date in ``dates`` that falls within it."""
    as_of_dates = F.array_distinct(
        F.array(*map(date_literal, dates)).cast("array<date>")
    )
    candidates = spells.filter(
        (F.col(start) <= F.array_max(as_of_dates))
        & (F.col(end) >= F.array_min(as_of_dates))
    )
    exploded = candidates.select(F.explode(as_of_dates).alias(name), "*")
    return exploded.filter(F.col(name).between(F.col(start), F.col(end)))


def merge_spells(
    spells: DataFrame, by: Sequence[str], start: str, end: str
) -> DataFrame:
    """Merge each id's overlapping or adjacent spells into disjoint ones, dropping invalid spells.

    Spells are first aggregated to one per start date, which bounds the window partition size even
    if the data is heavily skewed towards one id.
    """
    valid_spells = spells.filter(F.col(start) <= F.col(end))
    longest = valid_spells.groupBy(*by, start).agg(F.max(end).alias(end))
    islands = _with_island_ids(longest, by, start, end).groupBy(*by, "_run")
    return islands.agg(F.min(start).alias(start), F.max(end).alias(end)).drop("_run")


def resolve_overlaps(
    spells: DataFrame,
    by: Sequence[str],
    start: str,
    end: str,
    priority: Sequence[ColumnOrName],
) -> DataFrame:
    """Make each id's spells disjoint, assigning each day to the first spell in ``priority`` order.

    A spell may be trimmed, dropped or split. Resolving overlaps here, on the small table, means
    that a join to the result never duplicates rows and needs no deduplication.

    The spell boundaries divide the timeline into numbered segments. As in a segment tree, each
    spell is decomposed into a few aligned blocks of 1, 2, 4, ... segments, and each segment takes
    the top-ranked spell among the blocks that contain it. This costs one shuffle and O(n log n)
    for n spells, however they overlap. All spells of an id are processed in one task, so pass one
    per start date, or split them first with ``split_by_year``.
    """
    id_window = Window.partitionBy(*by)
    payload_cols = [name for name in spells.columns if name not in (*by, start, end)]

    def select_top_ranked(candidates: DataFrame, *keys: str) -> DataFrame:
        aggs = {name: F.min_by(name, "_rank") for name in payload_cols}
        aggs |= {"_rank": F.min("_rank"), "_day": F.min("_day")}
        return candidates.groupBy(*by, *keys).agg(*alias_columns(aggs))

    valid_spells = spells.filter(F.col(start) <= F.col(end))
    bounds = (
        valid_spells.withColumn(
            "_rank", F.row_number().over(id_window.orderBy(*priority))
        )
        .withColumn("_day", F.explode(F.array(start, F.date_add(end, 1))))
        .withColumn("_from", F.dense_rank().over(id_window.orderBy("_day")))
        .withColumn("_to", F.max("_from").over(Window.partitionBy(*by, "_rank")))
    )
    blocks = select_top_ranked(_compute_aligned_blocks(bounds), "_at", "_size")
    segment_index = F.expr("explode(sequence(_at, _at + _size - 1))")
    segments = select_top_ranked(blocks.withColumn("_at", segment_index), "_at")

    segment_window = id_window.orderBy("_at")
    is_continuation = F.lag("_rank").over(segment_window).eqNullSafe(F.col("_rank"))
    transitions = segments.withColumn("_continued", is_continuation).filter(
        "NOT _continued"
    )
    resolved = transitions.withColumns(
        {start: F.col("_day"), end: F.lead("_day").over(segment_window) - 1}
    )
    return resolved.filter("_rank IS NOT NULL").select(*spells.columns)


def split_by_year(
    spells: DataFrame, start: str, end: str, name: str = "year", years: int | Column = 1
) -> DataFrame:
    """Split spells into periods of ``years`` years, and add each period's first year as a column.

    Periods start in years that are multiples of their length, so 10 gives calendar decades.
    """
    valid_spells = spells.filter(F.col(start) <= F.col(end))
    first_year = F.year(start) - F.pmod(F.year(start), F.lit(years))
    periods = valid_spells.withColumn(
        name, F.explode(F.sequence(first_year, F.year(end), F.lit(years)))
    )
    return periods.withColumns(
        {
            start: F.greatest(start, F.make_date(name, F.lit(1), F.lit(1))),
            end: F.least(
                end, F.make_date(F.col(name) + years - 1, F.lit(12), F.lit(31))
            ),
        }
    )


def count_overlapping_spells(
    spells: DataFrame, by: Sequence[str], start: str, end: str, name: str = "n_spells"
) -> DataFrame:
    """Split each id's covered dates into disjoint segments and count the active spells in each."""
    boundaries = spells.filter(F.col(start) <= F.col(end)).select(
        *by,
        explode_structs(
            [
                record(_day=start, _step=F.lit(1)),
                record(_day=F.date_add(end, 1), _step=F.lit(-1)),
            ]
        ),
    )
    deltas = boundaries.groupBy(*by, "_day").agg(F.sum("_step").alias("_step"))
    id_window = Window.partitionBy(*by).orderBy("_day")
    segments = deltas.select(
        *by,
        F.col("_day").alias(start),
        F.date_sub(F.lead("_day").over(id_window), 1).alias(end),
        F.sum("_step").over(so_far(id_window)).alias(name),
    )
    return segments.filter(F.col(name) > 0)


def _compute_aligned_blocks(bounds: DataFrame) -> DataFrame:
    """Return the first and last aligned block of each ``_size`` within ``[_from, _to)``.

    Each boundary also supplies its segment's start date in ``_day``. An end boundary supplies only
    that date, and has a null ``_rank``.
    """
    sizes = "explode(transform(sequence(0, int(log2(_to - _from + 1))), n -> shiftleft(1, n)))"
    starts = "explode(array(_from + pmod(-_from, _size), _to - _to % _size - _size))"
    in_range = F.expr("_from <= _at AND _at + _size <= _to")
    is_boundary = F.expr("_at = _from AND _size = 1")
    blocks = bounds.withColumn("_size", F.expr(sizes)).withColumn("_at", F.expr(starts))
    return blocks.filter(in_range | is_boundary).withColumns(
        {
            "_rank": F.when(in_range, F.col("_rank")),
            "_day": F.when(is_boundary, F.col("_day")),
        }
    )


def _with_island_ids(
    spells: DataFrame, by: Sequence[str], start: str, end: str
) -> DataFrame:
    """Number each id's islands. A spell extends one if it starts at most a day after its end."""
    id_window = Window.partitionBy(*by).orderBy(start, end)
    is_continuation = F.datediff(start, F.max(end).over(before(id_window))) <= 1
    flagged = spells.withColumn("_run", F.when(is_continuation, 0).otherwise(1))
    return flagged.withColumn("_run", F.sum("_run").over(id_window))

"""Weighted quantiles: exact, using a distributed sort, or approximate, using histograms.

Rows with a null value, weight or group key, or with a negative weight, are excluded.
The input is read several times, so pass a plain table scan or a materialized DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capweave.functions.series import before, rolling_mean, series_window
from capweave.functions.stats import log_bin
from capweave.operators.joins import join_null_safe
from capweave.operators.ordering import with_running_totals
from capweave.sources.scratch import materialize, release

BINS_PER_DOUBLING = 4096
BINS_PER_REFINEMENT = 4096


@dataclass(frozen=True)
class QuantileSpec:
    """A quantile to compute.

    Rows are sorted by value, each positioned at the midpoint of its cumulative weight interval.
    By default ``q`` is a fraction of the total weight. With ``old_style`` it is a fraction of the
    distance from the first row to the last, which for equal weights is the standard interpolated
    percentile.
    """

    q: float
    old_style: bool = False

    def __post_init__(self) -> None:
        _validate_quantiles([self.q])


def weighted_quantiles(
    df: DataFrame,
    value: str,
    weight: str | None,
    quantiles: Mapping[str, float | QuantileSpec],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_used`` and the exact ``quantiles`` for each group, using a single sort.

    Rows are ordered by value, then weight. A quantile is interpolated between the two adjacent
    rows, clamped to the first or last value if out of range, and null if the positions have zero
    span. Without ``weight``, every row has weight 1.
    """
    specs = {
        name: q if isinstance(q, QuantileSpec) else QuantileSpec(q)
        for name, q in quantiles.items()
    }
    valid_df = _filter_valid_rows(df, value, weight, by)
    row_weight = F.expr("_weight * _copies")
    positions_df = with_running_totals(
        valid_df,
        by,
        ["_value", "_weight"],
        {"_through": row_weight},
        {"_total": row_weight},
        copies="_copies",
    ).selectExpr(
        "*",
        "_through - _weight * (_copies - 0.5D) AS _first_middle",
        "_through - _weight * 0.5D AS _last_middle",
    )
    if any(spec.old_style for spec in specs.values()):
        positions_df = _with_endpoint_weights(positions_df, valid_df, by)
    brackets = positions_df.groupBy(*by).agg(
        F.expr("coalesce(sum(_copies), 0)").alias("n_used"),
        *(F.expr(_bracket_quantile(spec)).alias(name) for name, spec in specs.items()),
    )
    return brackets.withColumns(
        {name: F.expr(_interpolate(f"`{name}`")) for name in specs}
    )


def quantile_bands(
    df: DataFrame,
    value: str,
    weight: str | None,
    date: str = "date",
    band: tuple[float, float] = (0.25, 0.75),
    window: int = 1,
    min_count: int | None = None,
    scale: float = 1.0,
) -> DataFrame:
    """Compute the weighted ``median`` and the ``lower`` and ``upper`` quantiles for each date.

    Each is smoothed with a rolling mean over ``window`` dates and then multiplied by ``scale``.
    """
    quantiles = {"lower": band[0], "median": 0.5, "upper": band[1]}
    date_window = series_window(date=date)
    smoothed = [
        (rolling_mean(name, date_window, window, min_count) * scale).alias(name)
        for name in quantiles
    ]
    return weighted_quantiles(df, value, weight, quantiles, by=[date]).select(
        date, *smoothed
    )


def approx_weighted_quantiles(
    df: DataFrame,
    value: str,
    weight: str | None,
    quantiles: Sequence[float],
    by: Sequence[str] = (),
    error: float = 0.0025,
) -> DataFrame:
    """Return ``n_used`` and an ``estimate`` (one of the input values) per group and ``quantile``.

    The estimate's weighted rank is guaranteed to be within ``error`` of the quantile. One pass
    builds a log-scale histogram; a further pass is needed only where a quantile falls into a bin
    with multiple distinct values and more than ``error`` of the total weight.
    """
    _validate_quantiles(quantiles)
    valid_df = _filter_valid_rows(df, value, weight, by).filter("_weight > 0")
    group_window = Window.partitionBy(*by)
    bins = (
        _build_histogram(valid_df, by, log_bin("_value", BINS_PER_DOUBLING))
        .withColumns(
            {
                "n_used": F.sum("_rows").over(group_window),
                "_total": F.sum("_mass").over(group_window),
            }
        )
        .withColumn("quantile", F.explode(F.lit(sorted({float(q) for q in quantiles}))))
        .withColumn("_below", F.lit(0.0))
    )
    needs_refinement = (F.col("_low") < F.col("_high")) & (
        F.col("_mass") > F.col("_total") * error
    )
    quantile_bins = materialize(_find_quantile_bins(bins, by))
    while not quantile_bins.filter(needs_refinement).isEmpty():
        refined = _find_quantile_bins(
            _refine_bins(valid_df, quantile_bins.filter(needs_refinement), by), by
        )
        previous = quantile_bins
        quantile_bins = materialize(
            quantile_bins.filter(~needs_refinement).unionByName(refined)
        )
        release(previous)
    return quantile_bins.select(
        *by, "quantile", "n_used", F.col("_low").alias("estimate")
    )


def _validate_quantiles(quantiles: Iterable[float]) -> None:
    for q in quantiles:
        if not 0 <= q <= 1:
            raise ValueError(f"a quantile must lie between 0 and 1, not {q}")


def _filter_valid_rows(
    df: DataFrame, value: str, weight: str | None, by: Sequence[str]
) -> DataFrame:
    weights = F.lit(1) if weight is None else F.col(weight)
    projected = df.select(
        *by,
        F.col(value).cast("double").alias("_value"),
        weights.cast("double").alias("_weight"),
    )
    return projected.dropna().filter("_weight >= 0")


def _join_group_column(
    df: DataFrame, group_df: DataFrame, by: Sequence[str], name: str
) -> DataFrame:
    """Join the per-group column ``name`` onto ``df``, or use a scalar subquery if ungrouped."""
    if by:
        return join_null_safe(df, group_df, by, "inner")
    return df.withColumn(name, group_df.select(name).scalar())


def _with_endpoint_weights(
    positions_df: DataFrame, valid_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add ``_outer``, a struct of the half-weights of each group's first and last rows."""
    half_weights = F.expr("""struct(
            min_by(_weight, struct(_value, _weight)) * 0.5D AS head,
            max_by(_weight, struct(_value, _weight)) * 0.5D AS tail
        )""")
    return _join_group_column(
        positions_df,
        valid_df.groupBy(*by).agg(half_weights.alias("_outer")),
        by,
        "_outer",
    )


def _bracket_quantile(spec: QuantileSpec) -> str:
    """Build a SQL aggregate expression that finds the rows on either side of a quantile.

    Values increase monotonically with position, so ``min`` and ``max`` find both neighbours.
    """
    q = f"{float(spec.q)!r}D"
    origin, span = "0D", "_total"
    if spec.old_style:
        origin = "_outer.head"
        span = "(_total - _outer.tail - _outer.head)"
    # Rounding error may push the last positions just past 1, and q = 1 must still include them.
    limit = "double('infinity')" if spec.q == 1 else q
    at_or_below = f"try_divide(_first_middle - {origin}, {span}) <= {limit}"
    return f"""struct(
        max({origin}) + {q} * max({span}) AS target,
        max(IF({at_or_below}, _last_middle, NULL)) AS low_at,
        max(IF({at_or_below}, _value, NULL)) AS low,
        min(IF(NOT {at_or_below}, _first_middle, NULL)) AS high_at,
        min(IF(NOT {at_or_below}, _value, NULL)) AS high
    )"""


def _interpolate(bracket: str) -> str:
    return f"""CASE
        WHEN {bracket}.high IS NULL OR {bracket}.target <= {bracket}.low_at THEN {bracket}.low
        WHEN {bracket}.low IS NULL OR {bracket}.target >= {bracket}.high_at THEN {bracket}.high
        ELSE {bracket}.low + ({bracket}.high - {bracket}.low) * ({bracket}.target - {bracket}.low_at) / ({bracket}.high_at - {bracket}.low_at)
    END"""


def _build_histogram(df: DataFrame, keys: Sequence[str], bin_expr: Column) -> DataFrame:
    return df.groupBy(*keys, bin_expr.alias("_bin")).agg(
        F.count("*").alias("_rows"),
        F.sum("_weight").alias("_mass"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )


def _find_quantile_bins(bins: DataFrame, by: Sequence[str]) -> DataFrame:
    """For each group and quantile, select the last bin that starts at or before the quantile."""
    bin_window = Window.partitionBy(*by, "quantile").orderBy("_low")
    weight_below = F.col("_below") + F.coalesce(
        F.sum("_mass").over(before(bin_window)), F.lit(0.0)
    )
    candidates = bins.withColumn("_below", weight_below).filter(
        "_below <= quantile * _total"
    )
    last_bins = candidates.withColumn("_next", F.lead("_low").over(bin_window)).filter(
        "_next IS NULL"
    )
    return last_bins.select(
        *by, "quantile", "n_used", "_total", "_below", "_mass", "_low", "_high"
    )


def _refine_bins(df: DataFrame, coarse_bins: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build a finer histogram of each coarse bin. A group has at most one such bin per quantile."""
    state_cols = ["quantile", "n_used", "_total", "_below"]
    bins_by_group = coarse_bins.groupBy(*by).agg(
        F.collect_list(F.struct(*state_cols, "_low", "_high")).alias("_wide")
    )
    in_range_df = (
        _join_group_column(df, bins_by_group, by, "_wide")
        .select(*df.columns, F.inline("_wide"))
        .filter("_value BETWEEN _low AND _high")
    )
    bin_expr = F.expr(
        f"floor((_value - _low) / (_high - _low) * {BINS_PER_REFINEMENT})"
    )
    return _build_histogram(in_range_df, [*by, *state_cols], bin_expr)

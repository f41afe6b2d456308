"""Summary statistics with exact quartiles, computed without a full sort.

Spark's built-in exact percentile collects all of a column's values in one task. Instead, a first
pass builds a histogram, which provides the moments and locates the bins containing the quartiles.
A second pass counts the values in only those bins. The input is read twice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capweave.functions.columns import double_array
from capweave.functions.dates import DateLike, in_date_range
from capweave.functions.series import so_far, whole
from capweave.functions.stats import QUARTILES, log_bin
from capweave.operators.ordering import with_running_totals
from capweave.sources.scratch import materialize
from capweave.sources.tables import literal_table

BINS_PER_DOUBLING = 128


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and interpolated quartiles per ``variable``."""
    report_rows = literal_table(
        df.sparkSession, line=range(len(columns)), variable=columns
    )
    return _summarise(
        df.select(F.posexplode(double_array(columns)).alias("line", "value")),
        report_rows,
    )


def describe_by_period(
    df: DataFrame,
    columns: Sequence[str],
    periods: Mapping[str, tuple[DateLike, DateLike]],
    date: str = "date",
) -> DataFrame:
    """Compute the ``describe`` statistics for each named date range. The ranges may overlap."""
    period_names, variables = zip(*product(periods, columns))
    report_rows = literal_table(
        df.sparkSession,
        line=range(len(variables)),
        period_name=period_names,
        variable=variables,
    )
    values = double_array(
        F.when(in_date_range(date, *periods[period]), F.col(variable))
        for period, variable in zip(period_names, variables)
    )
    return _summarise(
        df.select(F.posexplode(values).alias("line", "value")), report_rows
    )


def _summarise(unpivoted: DataFrame, report_rows: DataFrame) -> DataFrame:
    """Compute statistics of ``value`` for every report ``line``, including those with no values."""
    binned = unpivoted.filter("value IS NOT NULL").withColumn(
        "bin", log_bin("value", BINS_PER_DOUBLING)
    )
    bins = materialize(_build_histogram(binned))
    sum_sq = "sum(copies * (variance + pow(centre - mean, 2)))"
    moments = bins.groupBy("line").agg(
        F.expr("sum(copies) AS n"),
        F.expr("max(mean) AS mean"),
        F.expr(
            f"sqrt(try_divide(IF(min(low) < max(high), {sum_sq}, 0), sum(copies) - 1)) AS std"
        ),
        F.expr("min(low) AS min"),
        F.expr("max(high) AS max"),
    )
    summary = report_rows.join(moments, "line", "left").join(
        _compute_quartiles(binned, bins), "line", "left"
    )
    keys = [name for name in report_rows.columns if name != "line"]
    return summary.fillna(0, "n").select(
        *keys, "n", "mean", "std", "min", *QUARTILES, "max"
    )


def _build_histogram(binned: DataFrame) -> DataFrame:
    """Build a histogram per ``line``, flagging multi-valued bins a quartile needs as ``open``."""
    bins = binned.groupBy("line", "bin").agg(
        F.expr("count(*) AS copies"),
        F.expr("avg(value) AS centre"),
        F.expr("var_pop(value) AS variance"),
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
    )
    window = Window.partitionBy("line").orderBy("bin")
    cumulative = bins.withColumns(
        {
            "through": F.sum("copies").over(so_far(window)),
            "size": F.sum("copies").over(whole(window)),
            "total": F.sum(F.expr("copies * centre")).over(whole(window)),
        }
    )
    is_quartile_bin = " OR ".join(
        f"through > floor({_quantile_position(q)}) AND through - copies <= ceil({_quantile_position(q)})"
        for q in QUARTILES.values()
    )
    return cumulative.selectExpr(
        "*", "total / size AS mean", f"low < high AND ({is_quartile_bin}) AS open"
    )


def _compute_quartiles(binned: DataFrame, bins: DataFrame) -> DataFrame:
    """Compute quartiles from cumulative counts, expanding only ``open`` bins into value counts.

    A quartile needs two adjacent values, so each ``line`` has at most six open bins to broadcast.
    """
    open_bins = F.broadcast(bins.filter("open").select("line", "bin", "size"))
    value_counts = (
        binned.join(open_bins, ["line", "bin"]).groupBy("line", "size", "value").count()
    )
    bin_counts = bins.filter("NOT open").select("line", "size", "low", "copies")
    cumulative = with_running_totals(
        materialize(value_counts.union(bin_counts)),
        ["line"],
        ["value"],
        {"through": "count"},
    )

    def build_quartile_sql(q: float) -> str:
        lower = f"min(IF(through > floor({_quantile_position(q)}), value, NULL))"
        upper = f"min(IF(through > ceil({_quantile_position(q)}), value, NULL))"
        return f"{lower} + ({upper} - {lower}) * max({_quantile_position(q)} % 1)"

    quartiles = (
        F.expr(f"{build_quartile_sql(q)} AS {name}") for name, q in QUARTILES.items()
    )
    return cumulative.groupBy("line").agg(*quartiles)


def _quantile_position(q: float) -> str:
    """Return SQL for the zero-based position of quantile ``q`` among ``size`` sorted values."""
    return f"{q}D * (size - 1)"

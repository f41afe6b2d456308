"""Jobs that lag, compound, smooth, align and reshape price and return series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capweave.functions import caps, series
from capweave.indices.market import official_series
from capweave.operators import reshape, timeseries
from capweave.operators.checks import assert_unique_dates
from capweave.operators.joins import align_outer
from capweave.sources.tables import read_source

MONTH_COLUMNS = {month: f"m{month:02}" for month in range(1, 13)}
PRICE_VARIABLES = ("ret", "retx", "prc", "altprc", "vol", "shrout")


def lag_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add 1- and 12-row lags of price and return, and a 1-row lead of return, per security.

    Offsets are row-based and ignore date gaps. Use ``lag_calendar_month`` where gaps matter.
    """
    prices = read_source(spark, source_dir, "msf").select(
        "permno", "date", "prc", "ret"
    )
    lagged = timeseries.with_row_lags(
        prices, ["prc", "ret"], ["permno"], ["date"], (1, 12), "l"
    )
    return lagged.withColumn(
        "lead1_ret", F.lead("ret").over(series.series_window("permno"))
    )


def lag_calendar_month(
    spark: SparkSession,
    source_dir: str,
    column: str = "prc",
    id_column: str = "permno",
    lags: int = 1,
    freq: str = "ME",
) -> DataFrame:
    """Lag a column by calendar period (one month by default), so gaps never yield stale values.

    If a period has a lagged value but no row, a row is inserted and flagged as ``added``.
    """
    prices = read_source(spark, source_dir, "msf").select(id_column, "date", column)
    return timeseries.with_calendar_lag(
        prices, column, [id_column], freq, lags=lags, prefix="l"
    )


def price_pct_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute returns from split-adjusted prices, forward-filling missing prices.

    A row with a null price gets 0, and the next non-null price reflects the full change. Used to
    cross-check the vendor's returns.
    """
    prices = read_source(spark, source_dir, "msf")
    adjusted = prices.select("permno", "date", caps.adjusted_price().alias("adj_prc"))
    change = series.pct_change("adj_prc", series.series_window("permno"))
    return adjusted.withColumn("price_change", change)


def cumulative_return(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each security's cumulative growth factor, with and without dividends.

    A null return yields null for that row and is ignored in later rows. After a total loss, the
    factor stays at zero.
    """
    security_window = series.series_window("permno")
    return read_source(spark, source_dir, "msf").select(
        "permno",
        "date",
        series.growth("ret", security_window).alias("growth"),
        series.growth("retx", security_window).alias("growth_ex_dividends"),
    )


def rolling_mean_return(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute 12-row rolling mean returns per security, requiring 12 or at least 6 non-null values.

    The window is trailing, so there is no look-ahead.
    """
    security_window = series.series_window("permno")
    return read_source(spark, source_dir, "msf").select(
        "permno",
        "date",
        series.rolling_count("ret", security_window, 12).alias("n_values"),
        series.rolling_mean("ret", security_window, 12).alias("mean_full"),
        series.rolling_mean("ret", security_window, 12, min_count=6).alias("mean_min6"),
    )


def calendar_grid_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expand the price panel to one row for every security and month.

    Intended for methods that need a balanced panel. Inserted rows have ``observed`` set to false
    and a null return; values are not forward-filled.
    """
    prices = read_source(spark, source_dir, "msf")
    grid = timeseries.fill_calendar_grid(prices, ["ret"], ["permno"], "ME")
    return grid.withColumnRenamed("date", "month_end")


def quarter_boundaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the quarter ends spanning the price table's date range, with row counts per quarter.

    Useful for chart grid lines and for spotting quarters with low coverage.
    """
    return timeseries.quarter_boundaries(read_source(spark, source_dir, "msf"))


def series_outer_align(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full outer join the mean stock return, official return and mean loan rate on date.

    Returns one row per date present in any of the three series. Values are not forward-filled.
    """
    prices = read_source(spark, source_dir, "msf")
    trades = read_source(spark, source_dir, "repo_trades").dropna(subset="bus_dt")
    return align_outer(
        [
            prices.groupBy("date").agg(F.avg("ret").alias("avg_return")),
            official_series(read_source(spark, source_dir, "msix"), "ewretd"),
            trades.groupBy(F.col("bus_dt").alias("date")).agg(
                F.avg("rate").alias("avg_rate")
            ),
        ]
    )


def returns_pivot_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pivot returns to one row per security and year, with a column for each month.

    If a month has several dates, the latest return is used. Duplicate dates for a security fail
    the job.
    """
    prices = assert_unique_dates(read_source(spark, source_dir, "msf"), ["permno"])
    with_periods = prices.withColumns(
        {"year": F.year("date"), "month": F.month("date")}
    )
    return reshape.pivot_wide(
        with_periods, ["permno", "year"], "month", "ret", MONTH_COLUMNS, "date"
    )


def prices_unpivot_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unpivot prices to one row per security, date and variable, keeping null values.

    The transformation is lossless, so the six variables can be pivoted back.
    """
    prices = read_source(spark, source_dir, "msf")
    return reshape.unpivot_long(prices, ["permno", "date"], PRICE_VARIABLES)

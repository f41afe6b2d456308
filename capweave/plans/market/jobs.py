"""Jobs that build and evaluate total-market and market segment indices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capweave.functions.dates import DateLike, as_date
from capweave.indices import factors, market, segments, sensitivity, tracking
from capweave.operators.correlations import correlation_matrix
from capweave.operators.reshape import pivot_dynamic
from capweave.plans import inputs
from capweave.plans.inputs import EXTRACT_END, EXTRACT_START
from capweave.plans.securities.jobs import linked_fundamentals_panel
from capweave.securities.panel import eligible_rows
from capweave.sources.tables import read_source, store_table

# Treat mean returns with a standard deviation below this as constant; the variation is rounding error.
CONSTANT_RETURN_STD = 1e-7


def equal_weighted_index(
    spark: SparkSession,
    source_dir: str,
    start: DateLike = EXTRACT_START,
    end: DateLike = EXTRACT_END,
) -> DataFrame:
    """Compute each month's mean return, with and without dividends, and count the securities.

    Equal weighting reflects the performance of the typical company, which is a small cap.
    ``totcnt`` includes securities with a missing return.
    """
    return market.equal_weighted_index(inputs.panel(spark, source_dir, start, end))


def value_weighted_index(
    spark: SparkSession,
    source_dir: str,
    start: DateLike = EXTRACT_START,
    end: DateLike = EXTRACT_END,
) -> DataFrame:
    """Compute monthly returns weighted by prior-month market cap, and the total market cap.

    This is the return of the market portfolio. The first date is omitted, and a security has no
    weight in the month after a gap in its history.
    """
    return market.value_weighted_index(inputs.panel(spark, source_dir, start, end))


def market_index_compare(
    spark: SparkSession,
    source_dir: str,
    start: DateLike = EXTRACT_START,
    end: DateLike = EXTRACT_END,
) -> DataFrame:
    """Join the rebuilt monthly market indices to the official series.

    One row per date with an exact match in both. The rebuilt columns end in ``_manual``.
    """
    panel = inputs.panel(spark, source_dir, start, end)
    return market.compare_with_benchmark(
        panel, inputs.load_benchmark(spark, source_dir, start, end)
    )


def market_tracking_report(
    spark: SparkSession,
    source_dir: str,
    start: DateLike = EXTRACT_START,
    end: DateLike = EXTRACT_END,
) -> DataFrame:
    """Evaluate the four rebuilt market series against the acceptance thresholds.

    One row per series, with return differences, sign agreement, drift, correlation and difference
    in security count. ``passed`` is true if all five thresholds in ``indices.tracking`` are met.
    """
    years = (as_date(end) - as_date(start)).days / tracking.DAYS_PER_YEAR
    return tracking.market_tracking(
        market_index_compare(spark, source_dir, start, end), years
    )


def market_correlation_matrix(
    spark: SparkSession,
    source_dir: str,
    start: DateLike = EXTRACT_START,
    end: DateLike = EXTRACT_END,
) -> DataFrame:
    """Compute the correlation matrix of all official and rebuilt market return series.

    One row per ordered pair, using the months in which both series are non-null.
    """
    return_columns = [
        *tracking.MARKET_SERIES,
        *(f"{name}_manual" for name in tracking.MARKET_SERIES),
    ]
    return correlation_matrix(
        market_index_compare(spark, source_dir, start, end), return_columns
    )


def industry_indices(
    spark: SparkSession,
    source_dir: str,
    start: DateLike = EXTRACT_START,
    end: DateLike = EXTRACT_END,
) -> DataFrame:
    """Build equal-weighted and value-weighted indices for every two-digit SIC industry.

    One row per industry and date. Classifications are point-in-time, so later reclassifications
    do not affect historical values.
    """
    return segments.industry_indices(inputs.panel(spark, source_dir, start, end))


def industry_return_matrix(
    spark: SparkSession,
    source_dir: str,
    data_dir: str | None = None,
    start: DateLike = EXTRACT_START,
    end: DateLike = EXTRACT_END,
) -> DataFrame:
    """Pivot mean returns by SIC code, write the result and compute its correlation matrix.

    Returns one row per ordered pair of full SIC codes, using the dates on which both have a
    return. The pivoted table has one row per date and is written to ``industry_returns``.
    """
    panel = inputs.panel(spark, source_dir, start, end)
    pivoted = pivot_dynamic(panel, ["date"], "siccd", F.avg("ret"))
    industry_returns = store_table(pivoted, data_dir, "industry_returns")
    return correlation_matrix(
        industry_returns, industry_returns.columns[1:], CONSTANT_RETURN_STD
    ).selectExpr(
        "int(series_a) AS siccd_a", "int(series_b) AS siccd_b", "n_pairs", "correlation"
    )


def size_decile_indices(
    spark: SparkSession,
    source_dir: str,
    start: DateLike = EXTRACT_START,
    end: DateLike = EXTRACT_END,
) -> DataFrame:
    """Form size decile portfolios each December and compute their returns over the next year.

    One row per decile and date; decile 1 is the smallest. Used to measure the size premium.
    """
    return segments.size_decile_indices(inputs.panel(spark, source_dir, start, end))


def size_value_factors(
    spark: SparkSession,
    source_dir: str,
    start: DateLike = EXTRACT_START,
    end: DateLike = EXTRACT_END,
) -> DataFrame:
    """Compute size and value factors from six size/book-to-market portfolios formed each June.

    One row per date. Book values are lagged six months at formation to avoid look-ahead bias.
    """
    assignments = factors.size_value_groups(
        linked_fundamentals_panel(spark, source_dir, start, end)
    )
    panel = inputs.load_panel_by_security(spark, source_dir, start, end)
    return factors.size_value_factors(panel, assignments)


def cross_section_return_bands(
    spark: SparkSession,
    source_dir: str,
    start: DateLike = EXTRACT_START,
    end: DateLike = EXTRACT_END,
) -> DataFrame:
    """Compute the cap-weighted cross-sectional dispersion of returns for each month.

    One row per date, with the quartiles and standard deviation, which an index return does not capture.
    """
    return segments.return_bands(inputs.panel(spark, source_dir, start, end))


def peer_return_leave_one_out(
    spark: SparkSession,
    source_dir: str,
    start: DateLike = EXTRACT_START,
    end: DateLike = EXTRACT_END,
) -> DataFrame:
    """Compute each security's leave-one-out industry return, for use as a shift-share instrument.

    One row per panel row. Peers are weighted by their absolute prior-month market cap.
    """
    return segments.peer_returns(inputs.panel(spark, source_dir, start, end))


def universe_sensitivity(
    spark: SparkSession,
    source_dir: str,
    start: DateLike = EXTRACT_START,
    end: DateLike = EXTRACT_END,
) -> DataFrame:
    """Measure how the choice of share types affects the market indices and their tracking difference.

    One row per candidate universe (common stock, the standard share types, all types) and date.
    The vendor does not publish its universe, so this helps identify the closest match.
    """
    panel = inputs.panel(spark, source_dir, start, end, share_codes=None)
    return sensitivity.universe_indices(panel, read_source(spark, source_dir, "msix"))


def delisting_bias_study(
    spark: SparkSession,
    source_dir: str,
    start: DateLike = EXTRACT_START,
    end: DateLike = EXTRACT_END,
) -> DataFrame:
    """Measure survivorship bias by comparing market growth under each delisting treatment.

    One row per treatment and date. Uses the equal-weighted index, where failed companies have the
    most impact.
    """
    eligible_prices = eligible_rows(
        *inputs.load_panel_sources(spark, source_dir, start, end)
    )
    return sensitivity.delisting_bias(eligible_prices)

"""Jobs that reconstruct the headline index and its family, and evaluate the reconstructions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from capweave.functions.dates import DateLike
from capweave.indices import approximations, coverage, membership, portfolio, tracking
from capweave.operators.correlations import correlation_matrix
from capweave.operators.describe import describe
from capweave.plans import inputs
from capweave.plans.inputs import EXTRACT_END, EXTRACT_START, INDEX_START
from capweave.securities.layout import bucket_sources
from capweave.sources.scratch import materialize, create_scratch_folder
from capweave.sources.tables import find_table, read_source


def member_market_cap(
    spark: SparkSession,
    source_dir: str,
    start: DateLike = INDEX_START,
    end: DateLike = EXTRACT_END,
) -> DataFrame:
    """Compute the total adjusted market cap and count of index members at each month end.

    One row per panel date. A security with overlapping membership spells is counted once.
    """
    return membership.member_market_cap(
        *inputs.load_index_inputs(spark, source_dir, start, end)
    )


def index_method_a(
    spark: SparkSession,
    source_dir: str,
    start: DateLike = INDEX_START,
    end: DateLike = EXTRACT_END,
) -> DataFrame:
    """Approximate the index by its members' total market cap, rebased to the official level.

    One row per date present in both the panel and the benchmark. The method is simple, but
    incorrectly treats changes in membership or shares outstanding as returns.
    """
    member_caps = member_market_cap(spark, source_dir, start, end)
    return approximations.method_a(
        member_caps, inputs.load_benchmark(spark, source_dir, start, end)
    )


def index_method_b(
    spark: SparkSession,
    source_dir: str,
    start: DateLike = INDEX_START,
    end: DateLike = EXTRACT_END,
    initial: portfolio.InitialAllocation = "invest",
) -> DataFrame:
    """Approximate the index return with a portfolio of its members, rebalanced quarterly.

    One row per panel date, with a null return on the first date. Returns exclude dividends,
    consistent with the index.
    """
    panel, spells = inputs.load_index_inputs(spark, source_dir, start, end)
    return portfolio.rebalanced_index(panel, spells, initial=initial).select(
        "date", "ret_approx_b"
    )


def index_tracking_report(
    spark: SparkSession,
    source_dir: str,
    start: DateLike = INDEX_START,
    end: DateLike = EXTRACT_END,
) -> DataFrame:
    """Evaluate both methods against the official return and check the acceptance thresholds.

    One row per method, with its coverage, difference in mean return and correlation.
    """
    return tracking.method_tracking(
        _compute_both_methods(spark, source_dir, start, end)
    )


def method_comparison_series(
    spark: SparkSession,
    source_dir: str,
    start: DateLike = INDEX_START,
    end: DateLike = EXTRACT_END,
) -> DataFrame:
    """Compute monthly return differences and implied index levels for both methods.

    ``diff`` is method B's return minus the official return. Both level series start at the
    official index level.
    """
    return approximations.compare_methods(
        _compute_both_methods(spark, source_dir, start, end)
    )


def method_gap_summary(
    spark: SparkSession,
    source_dir: str,
    start: DateLike = INDEX_START,
    end: DateLike = EXTRACT_END,
) -> DataFrame:
    """Summarise monthly return differences: method B minus official, and method A minus B.

    A non-zero mean suggests bias; a large minimum or maximum difference suggests outlier months.
    """
    comparison = method_comparison_series(spark, source_dir, start, end)
    return describe(materialize(comparison), ["diff", "diff_a_less_b"])


def method_correlation_matrix(
    spark: SparkSession,
    source_dir: str,
    start: DateLike = INDEX_START,
    end: DateLike = EXTRACT_END,
) -> DataFrame:
    """Compute the correlation matrix of the official, method A and method B returns.

    One row per ordered pair, using the months in which both series are non-null.
    """
    return_columns = ["sprtrn", "ret_approx_a", "ret_approx_b"]
    return correlation_matrix(
        _compute_both_methods(spark, source_dir, start, end), return_columns
    )


def index_growth_report(
    spark: SparkSession,
    source_dir: str,
    start: DateLike = INDEX_START,
    end: DateLike = EXTRACT_END,
) -> DataFrame:
    """Measure each method's drift from the official level as monthly differences compound.

    One row each for the official series and the two methods.
    """
    return tracking.level_tracking(_compute_both_methods(spark, source_dir, start, end))


def index_family_returns(
    spark: SparkSession,
    source_dir: str,
    start: DateLike = INDEX_START,
    end: DateLike = EXTRACT_END,
) -> DataFrame:
    """Compute member count, total market cap and return for every index in the membership table.

    One row per index and panel date, with zeros where an index has no members.
    """
    panel, spells = inputs.load_index_inputs(spark, source_dir, start, end)
    return portfolio.rebalanced_index(panel, spells, by=["indno"])


def rebalance_frequency_study(
    spark: SparkSession,
    source_dir: str,
    start: DateLike = INDEX_START,
    end: DateLike = EXTRACT_END,
) -> DataFrame:
    """Compare how closely monthly, quarterly and annual rebalancing track the official index.

    One row per schedule and date, for assessing the trade-off between tracking error and turnover.
    """
    panel, spells = inputs.load_index_inputs(spark, source_dir, start, end)
    return portfolio.compare_schedules(
        panel, spells, read_source(spark, source_dir, "msix")
    )


def self_financing_portfolio(
    spark: SparkSession,
    source_dir: str,
    start: DateLike = INDEX_START,
    end: DateLike = EXTRACT_END,
) -> DataFrame:
    """Simulate a self-financing index portfolio with an initial value of 1, rebalanced quarterly.

    One row per panel date. Unlike in method B, weights drift between rebalances, so no interim
    trades are needed. The portfolio holds cash if a rebalance has no investable securities.
    """
    return portfolio.self_financing_portfolio(
        *inputs.load_index_inputs(spark, source_dir, start, end)
    )


def index_market_coverage(
    spark: SparkSession,
    source_dir: str,
    data_dir: str | None = None,
    start: DateLike = EXTRACT_START,
    end: DateLike = EXTRACT_END,
    index_start: DateLike = INDEX_START,
) -> DataFrame:
    """Compute the index's share of total market cap and its return difference from the market.

    One row per panel date. The market and portfolio calculations each scan the prices partitioned
    by security, so unbucketed sources are first written to ``data_dir`` as bucketed tables. Other
    jobs that read only those tables can then use that directory as their source.
    """
    if find_table(spark, source_dir, "msf").buckets is None:
        data_dir = data_dir or create_scratch_folder(spark)
        bucket_sources(spark, source_dir, data_dir)
        source_dir = data_dir
    panel = inputs.panel(spark, source_dir, start, end)
    return coverage.market_coverage(
        panel, inputs.membership(spark, source_dir), index_start
    )


def _compute_both_methods(
    spark: SparkSession, source_dir: str, start: DateLike, end: DateLike
) -> DataFrame:
    panel, spells = inputs.load_index_inputs(spark, source_dir, start, end)
    benchmark = inputs.load_benchmark(spark, source_dir, start, end)
    return approximations.compute_both_methods(panel, spells, benchmark)

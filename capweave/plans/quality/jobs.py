"""Jobs that validate, profile and compare the source tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capweave.functions import stats
from capweave.functions.dates import DateLike
from capweave.operators import describe, profiling, sets
from capweave.operators.joins import broadcast_by_date, union_by_name
from capweave.plans import inputs
from capweave.securities import companies, validation
from capweave.sources.schemas import PRICES
from capweave.sources.tables import read_source, read_table, store_table

BUILD_TABLES = ("msf", "msenames", "msedelist", "msix", "membership")
NUMERIC_PRICE_COLUMNS = (
    "ret",
    "retx",
    "prc",
    "altprc",
    "vol",
    "shrout",
    "cfacshr",
    "cfacpr",
)
SAMPLE_PERIODS = {
    "full": ("1947-01-01", "2023-12-31"),
    "early": ("1947-01-01", "1990-12-31"),
    "late": ("1990-01-01", "2023-12-31"),
}
# Joins that the jobs rely on, as (left table, right table, join keys).
MERGES = {
    "msf_membership": ("msf", "membership", ["permno"]),
    "msf_deliveries": ("msf", "msf_updates", ["permno", "date"]),
    "funda_secm": ("funda", "secm", ["gvkey", "datadate"]),
}


def input_validation(
    spark: SparkSession, source_dir: str, data_dir: str | None = None
) -> DataFrame:
    """Count the source rows that a build would drop or misinterpret, and store their keys.

    One row per check. Failures are written to ``validation_failures`` and do not stop the job.
    """
    check_suites = validation.build_check_suites(
        read_source(spark, source_dir, "msf"),
        read_source(spark, source_dir, "msenames"),
        read_source(spark, source_dir, "msedelist"),
        inputs.membership(spark, source_dir),
        read_source(spark, source_dir, "msix"),
    )
    failures = store_table(
        validation.find_failures(check_suites), data_dir, "validation_failures"
    )
    return validation.summarise_checks(check_suites, failures)


def table_profile(
    spark: SparkSession, source_dir: str, tables: Sequence[str] = BUILD_TABLES
) -> DataFrame:
    """Profile each column of ``tables``: data type and row, non-null and distinct counts.

    One row per column, with exact counts. Run on newly delivered data to detect all-null columns.
    """
    return profiling.profile_tables(
        {name: read_source(spark, source_dir, name) for name in tables}
    )


def approx_yearly_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the prices by year in a single pass, using sketches for approximate statistics.

    Row counts are exact. Distinct counts are typically within 1%, and quartiles within 0.1% in
    rank.
    """
    prices_by_year = read_source(spark, source_dir, "msf").groupBy(
        F.year("date").alias("year")
    )
    yearly_stats = prices_by_year.agg(
        F.count("*").alias("n_rows"),
        F.count("ret").alias("n_returns"),
        stats.approx_distinct("permno").alias("approx_securities"),
        stats.approx_distinct("permco").alias("approx_issuers"),
        stats.approx_quantiles("ret", list(stats.QUARTILES.values())).alias(
            "quartiles"
        ),
    )
    quartile_columns = {
        name: F.get("quartiles", i) for i, name in enumerate(stats.QUARTILES)
    }
    return yearly_stats.withColumns(quartile_columns).drop("quartiles")


def describe_columns(
    spark: SparkSession,
    source_dir: str,
    table: str = "msf",
    columns: Sequence[str] = NUMERIC_PRICE_COLUMNS,
) -> DataFrame:
    """Summarise numeric columns: count, mean, standard deviation, min, max and exact quartiles.

    One row per column. Nulls are excluded independently for each column.
    """
    return describe.describe(read_source(spark, source_dir, table), columns)


def describe_by_period(
    spark: SparkSession,
    source_dir: str,
    periods: Mapping[str, tuple[DateLike, DateLike]] = SAMPLE_PERIODS,
) -> DataFrame:
    """Summarise monthly returns for the full sample and for named, overlapping periods.

    One row per period and variable, to show whether the distribution has shifted.
    """
    prices = read_source(spark, source_dir, "msf")
    return describe.describe_by_period(prices, ["ret", "retx"], periods)


def frequency_tables(
    spark: SparkSession,
    source_dir: str,
    table: str = "repo_trades",
    columns: Sequence[str] = ("bus_tenor_bin", "cusip"),
) -> DataFrame:
    """Build a frequency table for each column, with percentages and cumulative percentages.

    One row per column and value. Null is counted as a separate value, so percentages sum to 100.
    """
    return profiling.frequency_table(read_source(spark, source_dir, table), columns)


def membership_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the spells and distinct securities for each membership flag, index family and index.

    One row per column and non-null value, ranked by spell count.
    """
    spells = read_source(spark, source_dir, "membership")
    counts = profiling.value_counts(
        spells, ["mbrflg", "indfam", "indno"], distinct="permno"
    )
    return counts.withColumnRenamed("n_distinct", "n_securities")


def merge_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure join key overlap between pairs of tables before joining them.

    One row per entry of ``MERGES``, with distinct key counts for each side and their intersection.
    """
    return _profile_merges(spark, source_dir, sets.merge_stats)


def approx_merge_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate join key overlap between pairs of tables without shuffling the keys.

    One row per entry of ``MERGES``. Each count's error is typically within 1% of the union's size.
    """
    return _profile_merges(spark, source_dir, sets.approx_merge_stats)


def security_month_key_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label each security-month key as present in the prices, the price updates or both.

    Keys in both are corrections or deletes; keys found only in the updates are new.
    """
    prices = read_source(spark, source_dir, "msf")
    updates = read_source(spark, source_dir, "msf_updates")
    return sets.key_presence(prices, updates, ["permno", "date"]).selectExpr(
        "permno",
        "date",
        "IF(in_left, IF(in_right, 'both', 'msf'), 'msf_updates') AS found_in",
    )


def row_difference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the price updates that have no identical row in the stored prices.

    This filters out no-op updates. Rows are compared with null-safe equality.
    """
    updates = read_source(spark, source_dir, "msf_updates").select(
        "update_id", *PRICES.names
    )
    # Updates cover few dates, so filter the prices to those dates to reduce the shuffle.
    update_dates = broadcast_by_date(updates.select("date").distinct())
    prices = read_source(spark, source_dir, "msf").join(
        update_dates, "date", "left_semi"
    )
    return sets.row_difference(updates, prices)


def dropped_row_locations(
    spark: SparkSession,
    source_dir: str,
    table: str = "company_links",
    extract: DataFrame | str | None = None,
    renamed: Mapping[str, str] | None = None,
) -> DataFrame:
    """Find the source file and row number of each row missing from an extract; no key is required.

    ``extract`` is a DataFrame or the path of a Parquet table, and ``renamed`` maps source column
    names to their names in the extract. By default, locates the unusable company links.
    """
    source_df = read_table(spark, source_dir, table)
    if extract is None:
        extract = companies.filter_usable_links(source_df)
        renamed = {"lpermno": "permno"}
    elif isinstance(extract, str):
        extract = spark.read.parquet(extract)
    return sets.locate_missing_rows(source_df, extract, renamed).drop("source_folder")


def _profile_merges(
    spark: SparkSession,
    source_dir: str,
    compute_stats: Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    table_names = {name for left, right, _ in MERGES.values() for name in (left, right)}
    tables = {name: read_source(spark, source_dir, name) for name in table_names}
    return union_by_name(
        [
            compute_stats(tables[left], tables[right], join_keys).select(
                F.lit(name).alias("merge_name"), "*"
            )
            for name, (left, right, join_keys) in MERGES.items()
        ]
    )

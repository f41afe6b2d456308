"""Data quality checks for source rows that the panel and indices would drop or misinterpret."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capweave.functions.dates import month_start
from capweave.functions.delisting import MIN_DELISTING_CODE
from capweave.operators.intervals import join_spells, count_overlapping_spells
from capweave.operators.joins import union_by_name
from capweave.securities.panel import with_delistings
from capweave.sources.scratch import materialize

FAILURE_COLUMNS = ("check_name", "permno", "date", "indno", "mbrstartdt", "mbrenddt")


@dataclass(frozen=True)
class CheckSuite:
    """Data quality checks for one dataset.

    ``evidence`` has one row per record, with the columns used by the SQL predicates in ``failures``.
    ``items`` has the same row count but is cheaper to count.
    """

    items: DataFrame
    evidence: DataFrame
    key: Sequence[str]
    failures: Mapping[str, str]


def build_check_suites(
    prices: DataFrame,
    names: DataFrame,
    delistings: DataFrame,
    membership: DataFrame,
    benchmark: DataFrame,
) -> list[CheckSuite]:
    """Build the check suites for all inputs. ``membership`` dates must already be parsed."""
    delisting_events = delistings.filter(F.col("dlstcd") >= MIN_DELISTING_CODE)
    securities = materialize(_listed_securities(prices, delisting_events))
    dates = prices.select("date").distinct()
    return [
        CheckSuite(
            prices,
            _prepare_price_checks(prices, names),
            ["permno", "date"],
            {
                "repeated_month": "rows_in_month > 1",
                "no_name": "n_names IS NULL",
                "several_names": "n_names > 1",
                "no_market_cap": "lacks_cap",
            },
        ),
        CheckSuite(
            delisting_events,
            delisting_events.withColumnRenamed("dlstdt", "date").join(
                securities, "permno", "left"
            ),
            ["permno", "date"],
            {"lost_delisting": "priced_at_end IS NOT TRUE"},
        ),
        CheckSuite(
            membership,
            membership.join(securities, "permno", "left"),
            ["permno", "indno", "mbrstartdt", "mbrenddt"],
            {
                "unusable_spell": "(mbrstartdt <= mbrenddt) IS NOT TRUE",
                "unknown_member": "priced_at_end IS NULL",
            },
        ),
        CheckSuite(
            dates,
            dates.join(benchmark, F.col("date") == F.col("caldt"), "left"),
            ["date"],
            {"no_benchmark": "caldt IS NULL"},
        ),
    ]


def find_failures(suites: Sequence[CheckSuite]) -> DataFrame:
    """Return one row per record and failed check. Key columns that do not apply are null."""

    def run_suite(suite: CheckSuite) -> DataFrame:
        check_results = (
            F.when(F.expr(sql), name) for name, sql in suite.failures.items()
        )
        failed_check = F.explode(F.array(*check_results)).alias("check_name")
        return suite.evidence.select(failed_check, *suite.key).dropna(
            subset="check_name"
        )

    return union_by_name(
        [run_suite(suite) for suite in suites], fill_missing=True
    ).select(*FAILURE_COLUMNS)


def summarise_checks(suites: Sequence[CheckSuite], failures: DataFrame) -> DataFrame:
    """Count the checked and failed records per ``check_name``."""
    checked_counts = [
        suite.items.agg(F.count("*").alias("n_checked")).withColumn(
            "check_name", F.explode(F.lit(list(suite.failures)))
        )
        for suite in suites
    ]
    failed_counts = failures.groupBy("check_name").agg(F.count("*").alias("n_failed"))
    return (
        union_by_name(checked_counts)
        .join(failed_counts, "check_name", "left")
        .fillna(0, "n_failed")
    )


def _prepare_price_checks(prices: DataFrame, names: DataFrame) -> DataFrame:
    missing_cap_sql = (
        "prc IS NULL OR shrout IS NULL OR cfacshr IS NULL OR coalesce(cfacpr, 0) = 0"
    )
    flagged_prices = prices.selectExpr(
        "permno", "date", f"{missing_cap_sql} AS lacks_cap"
    )
    name_counts = count_overlapping_spells(
        names, ["permno"], "namedt", "nameendt", "n_names"
    )
    month_window = Window.partitionBy("permno", month_start("date"))
    joined = join_spells(flagged_prices, name_counts, ["permno"], "namedt", "nameendt")
    return joined.withColumn("rows_in_month", F.count("*").over(month_window))


def _listed_securities(prices: DataFrame, delistings: DataFrame) -> DataFrame:
    """Return each security in ``prices``, flagging whether it has a row in its delisting month."""
    joined = with_delistings(prices, delistings)
    return joined.groupBy("permno").agg((F.count("dlstdt") > 0).alias("priced_at_end"))

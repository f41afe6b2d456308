"""Jobs that select, store and export the source tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capweave.functions.dates import DateLike, in_date_range
from capweave.operators import ordering
from capweave.operators.reshape import move_to_front, rename_duplicate_columns
from capweave.plans import inputs
from capweave.plans.inputs import EXTRACT_END, EXTRACT_START
from capweave.securities import companies
from capweave.sources.libraries import Libraries
from capweave.sources.sql import query_sources
from capweave.sources.tables import read_source, store_by_decade, store_table

TICKER_QUERY = "SELECT datadate, gvkey, cusip FROM funda WHERE tic IN (:tickers)"
RETURNS_BY_EXCHANGE_QUERY = """
    SELECT p.date, n.exchcd, count(*) AS n_rows, avg(p.ret) AS avg_return,
        count_if(p.cusip RLIKE '^[0-9A-Z]{8}' AND length(p.cusip) = 8) AS n_plain_cusips
    FROM msf AS p
    LEFT JOIN msenames AS n ON p.permno = n.permno AND p.date BETWEEN n.namedt AND n.nameendt
    GROUP BY p.date, n.exchcd
"""
VENDOR_PRICE_COMPARISON_QUERY = f"""
    WITH linked AS (
        SELECT DISTINCT p.permno, p.date, l.gvkey, abs(p.prc) AS price
        FROM prices.msf AS p
        JOIN prices.company_links AS l
            ON p.permno = l.lpermno AND p.date BETWEEN l.linkdt AND coalesce(l.linkenddt, p.date)
        WHERE {companies.USABLE_LINK_FILTER}
    )
    SELECT permno, date, s.gvkey, iid, datadate, price, prccm,
        try_divide(prccm, price) - 1 AS price_gap
    FROM linked
    JOIN accounts.secm AS s
        ON s.gvkey = linked.gvkey AND trunc(datadate, 'month') = trunc(date, 'month')
"""
WATCH_LIST = ("QAAAAA", "QAALSP", "QAAXLE", "QABJDT", "QABUWI", "QAAAAA", "Q'ZZ")
PRICE_COLUMNS = ("cusip", "permno", "date", "shrout", "prc", "ret", "retx")


def security_panel(
    spark: SparkSession,
    source_dir: str,
    data_dir: str | None = None,
    start: DateLike = EXTRACT_START,
    end: DateLike = EXTRACT_END,
) -> DataFrame:
    """Build and store the monthly panel of eligible securities used to construct the indices.

    One row per security and date, from a month before ``start`` so that the first month has
    weights. Each row has the name and share type as of that date, delisting-adjusted returns, and a
    market cap adjusted for corporate actions. ``shrout`` is converted to individual shares. The
    table is partitioned by decade, so queries on later years can prune the earlier partitions.
    """
    return store_by_decade(
        inputs.panel(spark, source_dir, start, end), data_dir, "security_panel"
    )


def benchmark_extract(
    spark: SparkSession,
    source_dir: str,
    data_dir: str | None = None,
    start: DateLike = EXTRACT_START,
    end: DateLike = EXTRACT_END,
) -> DataFrame:
    """Store the official index series for the given date range.

    Rows are stored unchanged, including gaps and nulls, since they are the reference data.
    """
    benchmark_df = inputs.load_benchmark(spark, source_dir, start, end)
    return store_table(benchmark_df, data_dir, "benchmark_extract")


def membership_extract(
    spark: SparkSession, source_dir: str, data_dir: str | None = None
) -> DataFrame:
    """Store all index membership spells, with their start and end strings parsed as dates.

    No rows are dropped or merged. An unparseable date becomes null, and its spell covers no days.
    """
    return store_table(
        inputs.membership(spark, source_dir), data_dir, "membership_extract"
    )


def link_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the usable primary links between securities and companies.

    The links are used to join prices to fundamentals. Duplicates and overlaps are preserved.
    """
    return companies.filter_usable_links(
        read_source(spark, source_dir, "company_links")
    )


def fundamentals_with_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each company's annual fundamentals to its share prices at the fiscal year end.

    One row per company, year end and share issue. Fundamentals with no price that day are dropped.
    """
    fundamentals_df = read_source(spark, source_dir, "funda")
    return companies.join_accounts_to_prices(
        fundamentals_df, read_source(spark, source_dir, "secm")
    )


def ticker_list_extract(
    spark: SparkSession,
    source_dir: str,
    tickers: Sequence[str] = WATCH_LIST,
    query: str = TICKER_QUERY,
) -> DataFrame:
    """Run a SQL query over the sources, with a list of tickers safely bound as ``:tickers``.

    By default, one row per filing of those companies, with its date and identifiers.
    """
    return rename_duplicate_columns(
        query_sources(spark, source_dir, query, {"tickers": tickers})
    )


def user_sql_query(
    spark: SparkSession,
    source_dir: str,
    query: str = RETURNS_BY_EXCHANGE_QUERY,
    params: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run user-supplied SQL that references the tables in ``source_dir`` by unqualified name.

    By default, one row per date and exchange with its mean return and count of well-formed CUSIPs.
    All result columns are kept, and duplicate column names get a numeric suffix.
    """
    return rename_duplicate_columns(query_sources(spark, source_dir, query, params))


def cross_library_sql(
    spark: SparkSession,
    source_dir: str,
    query: str = VENDOR_PRICE_COMPARISON_QUERY,
    libraries: Mapping[str, str] | None = None,
    params: Mapping[str, Any] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Run a user's own SQL across several folders, whose tables go by ``library.table``.

    ``libraries`` gives each name its folder; by default ``prices`` and ``accounts`` are both the
    source folder. The default query sets the two vendors' prices of each linked security and month
    side by side, with their relative gap. A repeated column name gets a number.
    """
    result_df = _build_libraries(spark, source_dir, libraries).query(
        query, params, limit=limit
    )
    return rename_duplicate_columns(result_df)


def library_table_extract(
    spark: SparkSession,
    source_dir: str,
    table: str = "accounts.secm",
    columns: Sequence[str] = ("gvkey", "iid", "datadate", "prccm"),
    libraries: Mapping[str, str] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Read chosen columns of one ``library.table``, whole or, for a first look, up to a limit."""
    return _build_libraries(spark, source_dir, libraries).table(table, columns, limit)


def price_window_extract(
    spark: SparkSession,
    source_dir: str,
    table: str = "msf",
    columns: Sequence[str] = PRICE_COLUMNS,
    start: DateLike = "2023-01-01",
    end: DateLike = "2023-12-31",
    date: str = "date",
) -> DataFrame:
    """Read selected columns of a table for a date range, with the date and security columns first.

    Values are unchanged. Both the projection and the date filter are pushed down to the scan.
    """
    filtered_df = read_source(spark, source_dir, table).filter(
        in_date_range(date, start, end)
    )
    key_columns = [name for name in (date, "permno") if name in columns]
    return move_to_front(filtered_df.select(*columns), key_columns)


def sorted_price_export(
    spark: SparkSession, source_dir: str, data_dir: str | None = None
) -> DataFrame:
    """Export all prices sorted by CUSIP and date, with file names following the sort order.

    ``place`` is a consecutive row number from 1. Null CUSIPs sort last; ``permno`` breaks ties.
    """
    prices_df = read_source(spark, source_dir, "msf").select(
        "cusip", "date", "permno", "prc", "ret"
    )
    order_by = [*ordering.nulls_last("cusip"), "date", "permno"]
    numbered_df = move_to_front(
        ordering.with_row_numbers(prices_df, [], order_by), ["place"]
    )
    return store_table(
        numbered_df.sortWithinPartitions("place"), data_dir, "sorted_price_export"
    )


def first_and_latest_rows(
    spark: SparkSession, source_dir: str, n: int = 10
) -> DataFrame:
    """Return the ``n`` earliest and ``n`` latest rows of the price table.

    ``place`` counts from the start when ``side`` is ``first`` and from the end when ``latest``.
    """
    prices_df = read_source(spark, source_dir, "msf").select(
        "date", "permno", "prc", "ret"
    )
    head_df = ordering.first_rows(prices_df, ["date", "permno"], n).withColumn(
        "side", F.lit("first")
    )
    tail_df = ordering.last_rows(prices_df, ["date", "permno"], n).withColumn(
        "side", F.lit("latest")
    )
    return move_to_front(head_df.union(tail_df), ["side", "place"])


def _build_libraries(
    spark: SparkSession, source_dir: str, library_dirs: Mapping[str, str] | None
) -> Libraries:
    return Libraries(
        spark, library_dirs or {"prices": source_dir, "accounts": source_dir}
    )

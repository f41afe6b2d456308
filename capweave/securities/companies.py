"""Map securities to companies: issuers, links, financial statements and security families."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capweave.functions import caps
from capweave.functions.bloom import might_match
from capweave.functions.columns import record, explode_structs
from capweave.functions.dates import DateLike, date_literal
from capweave.functions.series import is_first, so_far, series_window
from capweave.operators.components import connected_components
from capweave.operators.groups import with_group_aggregates
from capweave.operators.intervals import join_spells, resolve_overlaps, split_by_year
from capweave.sources.scratch import materialize

# Flags for standard-format financial statements: industrial format, consolidated, standardised.
STANDARD_FORMAT_FILTER = "indfmt = 'INDL' AND consol = 'C' AND datafmt = 'STD'"
# Link types starting with L are researched links; C and P mark a company's primary security.
USABLE_LINK_FILTER = "startswith(linktype, 'L') AND linkprim IN ('C', 'P')"
ACCOUNTS_UNIT = 1_000_000
# Links and statements are joined on company and decade to limit the comparisons per link.
YEARS_PER_DECADE = 10
# Link count above which a security is a hot key, and the capacity of the hot-key Bloom filter.
CROWDED_LINKS, CROWDED_SECURITIES = 1_000, 10_000


def filter_standard_accounts(accounts: DataFrame) -> DataFrame:
    """Filter to standard-format statements, which have one row per company and fiscal year end."""
    return accounts.filter(STANDARD_FORMAT_FILTER)


def filter_usable_links(links: DataFrame) -> DataFrame:
    """Filter to researched primary links and rename the security ID to match the price table."""
    return links.filter(USABLE_LINK_FILTER).withColumnRenamed("lpermno", "permno")


def join_accounts_to_prices(accounts: DataFrame, issue_prices: DataFrame) -> DataFrame:
    """Join standard-format statements to each issue's price and share count at fiscal year end."""
    joined = filter_standard_accounts(accounts).join(
        issue_prices, ["gvkey", "datadate"]
    )
    return joined.select(
        "gvkey",
        "datadate",
        "iid",
        "tic",
        "conm",
        "assets",
        "liabilities",
        "prccm",
        "cshoq",
    )


def issuer_market_caps(prices: DataFrame) -> DataFrame:
    """Compute total market cap, largest security and running maximum cap per issuer and date."""
    market_cap = caps.plain_cap()
    largest = F.min(
        F.when(market_cap.isNotNull(), record(smallness=-market_cap, permno="permno"))
    )
    issuers = prices.groupBy("permco", "date").agg(
        F.count("*").alias("n_securities"),
        F.sum(market_cap * caps.SHARES_PER_UNIT).alias("company_cap"),
        largest["permno"].alias("main_permno"),
    )
    return issuers.withColumn(
        "peak_cap", F.max("company_cap").over(so_far(series_window("permco")))
    )


def with_book_values(
    panel: DataFrame,
    links: DataFrame,
    accounts: DataFrame,
    first_day: DateLike,
    last_day: DateLike,
) -> DataFrame:
    """As-of join each panel row to its company's latest financial statement.

    All panel dates must fall between ``first_day`` and ``last_day``. Adds ``gvkey``, ``datadate``,
    ``book_equity`` and ``book_to_market``. Links and statements are first combined into one timeline
    per security, so the panel is joined once on its existing partition key and is never shuffled
    by company.
    """
    link_spells = _owner_spells(filter_usable_links(links), first_day, last_day)
    account_spells = _account_spells(
        filter_standard_accounts(accounts), first_day, last_day
    ).withColumnsRenamed({"first_day": "books_from", "last_day": "books_to"})
    # Force a sort-merge join. Spark estimates the size of the exploded intervals from the much
    # smaller source file, and would broadcast them even when they are too large.
    spells = link_spells.join(
        account_spells.hint("merge"), ["gvkey", "year"], "left"
    ).select(
        "permno",
        F.greatest("first_day", "books_from").alias("first_day"),
        F.least("last_day", "books_to").alias("last_day"),
        "gvkey",
        "datadate",
        "book_equity",
    )
    valid_spells = spells.filter("first_day <= last_day")
    joined = join_spells(
        panel, valid_spells.hint("merge"), ["permno"], "first_day", "last_day"
    )
    book_to_market = F.try_divide("book_equity", "market_cap")
    return joined.drop("first_day", "last_day").withColumn(
        "book_to_market", book_to_market
    )


def find_security_families(prices: DataFrame, links: DataFrame) -> DataFrame:
    """Return the minimum security ID and the size of each security's connected component.

    Two securities are connected if they ever share either vendor's company identifier. To avoid
    all-pairs edges, each security is linked only to the company's minimum security ID.
    """
    edges = materialize(
        _security_company_edges(prices, "permco").union(
            _security_company_edges(filter_usable_links(links), "gvkey")
        )
    )
    hub_edges = with_group_aggregates(edges, ["company"], {"hub": F.min("permno")})
    components = connected_components(hub_edges, "permno", "hub").withColumnRenamed(
        "node", "permno"
    )
    securities = edges.select("permno").distinct().join(components, "permno", "left")
    families = materialize(
        securities.withColumn("component", F.coalesce("component", "permno"))
    )
    aggregates = {"group_id": F.min("permno"), "group_size": F.count("*")}
    return with_group_aggregates(families, ["component"], aggregates).drop("component")


def _security_company_edges(df: DataFrame, id_column: str) -> DataFrame:
    """Return distinct (``permno``, ``company``) pairs, prefixing company IDs with the column name."""
    pairs = df.select("permno", id_column).dropna().distinct()
    return pairs.selectExpr("permno", f"concat('{id_column} ', {id_column}) AS company")


def _pieces(
    spells: DataFrame, first_day: DateLike, last_day: DateLike, years: int | Column
) -> DataFrame:
    """Clip intervals to the date range, closing open ends, and split into periods of ``years``."""
    clipped = spells.dropna(subset="first_day").withColumns(
        {
            "first_day": F.greatest("first_day", date_literal(first_day)),
            "last_day": F.least("last_day", date_literal(last_day)),
        }
    )
    return split_by_year(clipped, "first_day", "last_day", years=years)


def _owner_spells(
    links: DataFrame, first_day: DateLike, last_day: DateLike
) -> DataFrame:
    """Resolve overlapping links so that each security maps to one company on any date.

    Prefers primary links, then the latest start date, then the lowest ``gvkey``. Each output
    interval falls within the decade starting at ``year``. Links of hot-key securities are split by
    single year, so most segments have identical bounds and can be deduplicated by priority. This
    limits the number of comparisons even if one security has most of the links.
    """
    priority = record(
        secondary=F.col("linkprim") != "P", age=-F.unix_date("linkdt"), gvkey="gvkey"
    )
    candidates = links.dropna(subset="permno").select(
        "permno",
        F.col("linkdt").alias("first_day"),
        F.col("linkenddt").alias("last_day"),
        priority.alias("claim"),
    )
    hot_keys = (
        candidates.groupBy("permno")
        .count()
        .filter(F.col("count") > CROWDED_LINKS)
        .drop("count")
    )
    years = F.when(might_match(hot_keys, ["permno"], CROWDED_SECURITIES), 1).otherwise(
        YEARS_PER_DECADE
    )
    segments = _pieces(
        candidates.withColumn("years", years), first_day, last_day, F.col("years")
    )
    by_interval = segments.groupBy("permno", "year", "first_day", "last_day")
    deduped = by_interval.agg(F.min("claim").alias("claim"))
    resolved = resolve_overlaps(
        deduped, ["permno", "year"], "first_day", "last_day", ["claim"]
    )
    decade = F.col("year") - F.pmod("year", F.lit(YEARS_PER_DECADE))
    return resolved.withColumns({"gvkey": F.col("claim.gvkey"), "year": decade}).drop(
        "claim"
    )


def _account_spells(
    accounts: DataFrame, first_day: DateLike, last_day: DateLike
) -> DataFrame:
    """Build each statement's validity interval, plus a null-valued one before a company's first."""
    company_window = series_window("gvkey", date="datadate")
    with_validity = accounts.select(
        "gvkey",
        "datadate",
        F.expr(f"(assets - liabilities) * {ACCOUNTS_UNIT}").alias("book_equity"),
        F.date_sub(F.lead("datadate").over(company_window), 1).alias("valid_to"),
        F.when(is_first(company_window), date_literal(first_day)).alias("blank_from"),
    )
    statement_spell = record(
        first_day="datadate",
        last_day="valid_to",
        datadate="datadate",
        book_equity="book_equity",
    )
    placeholder_spell = record(
        first_day="blank_from",
        last_day=F.date_sub("datadate", 1),
        datadate=F.lit(None),
        book_equity=F.lit(None),
    )
    spells = with_validity.select(
        "gvkey", explode_structs([statement_spell, placeholder_spell])
    )
    return _pieces(spells, first_day, last_day, YEARS_PER_DECADE)

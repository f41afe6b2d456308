"""Jobs that derive attributes for security-months and their issuers and companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from capweave.functions import caps
from capweave.functions.dates import DateLike, subtract_month
from capweave.functions.delisting import return_treatments
from capweave.functions.identifiers import cusip9
from capweave.functions.stats import QUARTILES
from capweave.indices.divisor import with_float_caps
from capweave.operators.groups import with_leave_one_out_sum
from capweave.operators.intervals import join_spells
from capweave.operators.quantiles import weighted_quantiles
from capweave.operators.weighted import with_weighted_mean
from capweave.plans import inputs
from capweave.plans.inputs import EXTRACT_END, EXTRACT_START
from capweave.securities import companies, history
from capweave.securities.panel import with_delistings
from capweave.sources.bucketed import BucketedStore, choose_bucket_count
from capweave.sources.scratch import create_scratch_folder
from capweave.sources.tables import read_source, table_bytes


def market_cap_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the signed, plain, adjusted and free-float market cap for each security-month.

    The indices use different definitions; this allows a side-by-side comparison.
    """
    prices = read_source(spark, source_dir, "msf")
    shares = caps.shares_from_thousands()
    return with_float_caps(
        prices, read_source(spark, source_dir, "float_factors")
    ).select(
        "permno",
        "date",
        caps.signed_cap(shares=shares).alias("signed_cap"),
        caps.plain_cap(shares=shares).alias("plain_cap"),
        caps.adjusted_cap(shares).alias("adjusted_cap"),
        "iwf",
        "float_cap",
    )


def delisting_return_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the return for each security-month under every delisting treatment.

    The treatments differ only in the delisting month. See ``functions.delisting`` for the rules.
    """
    prices = read_source(spark, source_dir, "msf")
    joined = with_delistings(prices, read_source(spark, source_dir, "msedelist"))
    return_columns = (
        ret.alias(f"ret_{name}") for name, ret in return_treatments().items()
    )
    return joined.select("permno", "date", "dlstcd", "dlret", *return_columns)


def returns_with_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Left join each return to all company names valid on its date.

    Unlike in the panel, overlapping name records each produce a row, so overlaps stay visible.
    """
    prices = read_source(spark, source_dir, "msf")
    names = read_source(spark, source_dir, "msenames")
    joined = join_spells(prices, names, ["permno"], "namedt", "nameendt")
    return joined.select("permno", "date", "ret", "namedt", "comnam")


def cusip_check_digits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append check digits to form nine-character CUSIPs for joining to other vendors' tables.

    One row per price row. ``cusip9`` is null for a malformed CUSIP.
    """
    prices = read_source(spark, source_dir, "msf")
    return prices.select("permno", "date", "cusip", cusip9("cusip").alias("cusip9"))


def company_market_cap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate share classes by issuer: total market cap, largest security and running maximum.

    One row per issuer and date, since a company's market cap includes all its share classes.
    """
    return companies.issuer_market_caps(read_source(spark, source_dir, "msf"))


def weighted_mean_on_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the issuer's volume-weighted mean return to each security-month.

    The mean covers all the issuer's dates and is also added to rows with a null return.
    """
    prices = read_source(spark, source_dir, "msf").select(
        "permno", "date", "permco", "ret", "vol"
    )
    return with_weighted_mean(prices, "ret", "vol", ["permco"], "issuer_mean_ret").drop(
        "vol"
    )


def grouped_weighted_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each issuer's exact volume-weighted quartiles of monthly returns.

    One row per issuer. The quartiles are null for issuers with no trading volume.
    """
    prices = read_source(spark, source_dir, "msf")
    return weighted_quantiles(prices, "ret", "vol", QUARTILES, by=["permco"])


def leave_one_out_sums(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add leave-one-out issuer and market volume totals to each security-month.

    Both totals are per date and exclude the current row. They are null if its volume is null.
    """
    volumes = read_source(spark, source_dir, "msf").select(
        "permno", "date", "permco", "vol"
    )
    with_market_sum = with_leave_one_out_sum(
        volumes, ["date"], "vol", "market_others_vol"
    )
    # Most issuers have a single security.
    with_both_sums = with_leave_one_out_sum(
        with_market_sum,
        ["permco", "date"],
        "vol",
        "issuer_others_vol",
        mostly_alone=True,
    )
    return with_both_sums.select(
        *volumes.columns, "issuer_others_vol", "market_others_vol"
    )


def linked_fundamentals_panel(
    spark: SparkSession,
    source_dir: str,
    start: DateLike = EXTRACT_START,
    end: DateLike = EXTRACT_END,
) -> DataFrame:
    """Enrich each panel row with its linked company, latest fundamentals and book-to-market ratio.

    One row per panel row. Fundamentals apply as of their fiscal year end, with no staleness limit.
    """
    enriched_panel = companies.with_book_values(
        inputs.load_panel_by_security(spark, source_dir, start, end),
        read_source(spark, source_dir, "company_links"),
        read_source(spark, source_dir, "funda"),
        subtract_month(start),
        end,
    )
    return enriched_panel.select(
        "permno",
        "date",
        "gvkey",
        "datadate",
        "market_cap",
        "book_equity",
        "book_to_market",
    )


def linked_security_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group securities into corporate families by finding connected components.

    One row per security. ``group_id`` is the minimum security ID in its component.
    """
    prices = read_source(spark, source_dir, "msf")
    return companies.find_security_families(
        prices, read_source(spark, source_dir, "company_links")
    )


def security_history_store(
    spark: SparkSession,
    source_dir: str,
    data_dir: str | None = None,
    start: DateLike = EXTRACT_START,
    end: DateLike = EXTRACT_END,
    buckets: int | None = None,
) -> DataFrame:
    """Bucket the panel and spells by security, then derive lags and membership without a shuffle.

    One row per panel row, with the inputs for a momentum study: prior-month market cap, next-month
    return, trailing one-year return and an index membership flag. Downstream jobs can read the
    bucketed store, ``by_security.buckets``, with ``securities.history.load_by_security``.
    """
    store = BucketedStore(
        spark, f"{data_dir or create_scratch_folder(spark)}/by_security.buckets"
    )
    panel = inputs.panel(spark, source_dir, start, end)
    spells = inputs.membership(spark, source_dir)
    buckets = buckets or choose_bucket_count(
        spark, table_bytes(spark, source_dir, "msf")
    )
    history.store_by_security(store, history.SecurityTables(panel, spells), buckets)
    return history.build_security_histories(*history.load_by_security(store))

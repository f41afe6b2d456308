"""Schemas for every table that is read from storage."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_BIGINT = LongType()
_BOOLEAN = BooleanType()
_DATE = DateType()
_DOUBLE = DoubleType()
_INT = IntegerType()
_STRING = StringType()
_TIMESTAMP = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Monthly prices, one row per security (permno) and date. permco is the issuer. ret and retx are
# the returns with and without dividends, shrout is in thousands, and cfacshr and cfacpr are the
# cumulative adjustment factors for shares and prices.
PRICES = _schema(
    permno=_BIGINT,
    permco=_BIGINT,
    date=_DATE,
    cusip=_STRING,
    ret=_DOUBLE,
    retx=_DOUBLE,
    prc=_DOUBLE,
    altprc=_DOUBLE,
    vol=_DOUBLE,
    shrout=_DOUBLE,
    cfacshr=_DOUBLE,
    cfacpr=_DOUBLE,
)

# Updates to price rows. Rows with the same update_id are duplicates.
PRICE_DELIVERIES = StructType(
    _schema(update_id=_BIGINT, issued_at=_TIMESTAMP, withdrawn=_BOOLEAN).fields
    + PRICES.fields
)

# Name history, one row per security and effective date. shrcd is the share type.
NAMES = _schema(
    permno=_BIGINT,
    namedt=_DATE,
    nameendt=_DATE,
    shrcd=_INT,
    exchcd=_INT,
    siccd=_INT,
    comnam=_STRING,
    shrcls=_STRING,
    naics=_STRING,
)

# Delisting events, at most one row per security.
DELISTINGS = _schema(
    permno=_BIGINT, dlstdt=_DATE, dlstcd=_INT, dlret=_DOUBLE, dlretx=_DOUBLE
)

# The official indices, one row per date. sprtrn and spindx are the headline return and level.
BENCHMARK = _schema(
    caldt=_DATE,
    vwretd=_DOUBLE,
    vwindd=_DOUBLE,
    vwretx=_DOUBLE,
    vwindx=_DOUBLE,
    ewretd=_DOUBLE,
    ewindd=_DOUBLE,
    ewretx=_DOUBLE,
    ewindx=_DOUBLE,
    sprtrn=_DOUBLE,
    spindx=_DOUBLE,
    totval=_DOUBLE,
    totcnt=_BIGINT,
)


def _membership_schema(date_type: DataType) -> StructType:
    return _schema(
        permno=_BIGINT,
        indno=_BIGINT,
        mbrstartdt=date_type,
        mbrenddt=date_type,
        mbrflg=_STRING,
        indfam=_BIGINT,
    )


# A security's membership periods in an index (indno), with raw and with parsed start and end dates.
MEMBERSHIP_TEXT = _membership_schema(_STRING)
MEMBERSHIP = _membership_schema(_DATE)

# The investable weight factor (free-float fraction) of each security.
FLOAT_FACTORS = _schema(permno=_BIGINT, iwf=_DOUBLE)

# Published divisors, one row per index and date.
DIVISORS = _schema(indno=_BIGINT, caldt=_DATE, divisor=_DOUBLE)

# Annual fundamentals in millions, one row per company (gvkey), year end and reporting format.
ACCOUNTS = _schema(
    gvkey=_STRING,
    datadate=_DATE,
    indfmt=_STRING,
    consol=_STRING,
    datafmt=_STRING,
    tic=_STRING,
    conm=_STRING,
    cusip=_STRING,
    assets=_DOUBLE,
    liabilities=_DOUBLE,
)

# Prices from the fundamentals vendor, one row per company, share issue and month end.
ISSUE_PRICES = _schema(
    gvkey=_STRING, iid=_STRING, datadate=_DATE, prccm=_DOUBLE, cshoq=_DOUBLE
)

# Security-to-company links with effective dates. A null end date means the link is still active.
COMPANY_LINKS = _schema(
    gvkey=_STRING,
    lpermno=_BIGINT,
    linktype=_STRING,
    linkprim=_STRING,
    linkdt=_DATE,
    linkenddt=_DATE,
)

# Repo trades; cusip identifies the collateral. Rows with the same trade_id are duplicates.
TRADES = _schema(
    trade_id=_BIGINT,
    trade_ts=_TIMESTAMP,
    bus_dt=_DATE,
    fdate=_DATE,
    cusip=_STRING,
    trade_direction=_STRING,
    bus_tenor_bin=_STRING,
    rate=_DOUBLE,
    start_leg_amount=_DOUBLE,
    remark=_STRING,
)

# The security panel, one row per security and date. Here shrout is in shares, not thousands.
PANEL = _schema(
    date=_DATE,
    permno=_BIGINT,
    permco=_BIGINT,
    shrcd=_INT,
    exchcd=_INT,
    comnam=_STRING,
    shrcls=_STRING,
    ret=_DOUBLE,
    retx=_DOUBLE,
    dlret=_DOUBLE,
    dlretx=_DOUBLE,
    dlstcd=_INT,
    prc=_DOUBLE,
    altprc=_DOUBLE,
    vol=_DOUBLE,
    shrout=_DOUBLE,
    cfacshr=_DOUBLE,
    cfacpr=_DOUBLE,
    naics=_STRING,
    siccd=_INT,
    adj_shrout=_DOUBLE,
    adj_prc=_DOUBLE,
    market_cap=_DOUBLE,
)

# Announced splits and payouts. ratio is a split's new shares per old share, and amount is a
# payout's value per share on its ex-date. Rows with the same action_id are duplicates.
CORPORATE_ACTIONS = _schema(
    action_id=_BIGINT,
    permno=_BIGINT,
    exdt=_DATE,
    kind=_STRING,
    ratio=_DOUBLE,
    amount=_DOUBLE,
)

# The reconstructed market indices, one row per date.
MARKET_INDICES = _schema(
    date=_DATE,
    vwretd=_DOUBLE,
    vwretx=_DOUBLE,
    totval=_DOUBLE,
    ewretd=_DOUBLE,
    ewretx=_DOUBLE,
    totcnt=_BIGINT,
)

EQUAL_WEIGHTED_INDEX = _schema(
    date=_DATE, ewretd=_DOUBLE, ewretx=_DOUBLE, totcnt=_BIGINT
)

# Hourly lending totals that can be updated incrementally, and the IDs of trades already counted.
# rated_amount is the total amount of the trades with a non-null rate.
HOURLY_SUMS = _schema(
    hour_start=_TIMESTAMP,
    trade_direction=_STRING,
    n_trades=_BIGINT,
    total_amount=_DOUBLE,
    rated_amount=_DOUBLE,
    rate_times_amount=_DOUBLE,
)
COUNTED_TRADES = _schema(trade_id=_BIGINT)

# Vendor table schemas, keyed by table name in the source folder.
SOURCES = {
    "msf": PRICES,
    "msf_updates": PRICE_DELIVERIES,
    "msenames": NAMES,
    "msedelist": DELISTINGS,
    "msix": BENCHMARK,
    "membership": MEMBERSHIP_TEXT,
    "float_factors": FLOAT_FACTORS,
    "divisors": DIVISORS,
    "funda": ACCOUNTS,
    "secm": ISSUE_PRICES,
    "company_links": COMPANY_LINKS,
    "repo_trades": TRADES,
    "corporate_actions": CORPORATE_ACTIONS,
}


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(
    df: DataFrame, required: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df``, or raise an error listing missing required columns. Extras are allowed."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in required if name.lower() not in present]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks required columns: {', '.join(missing)}"
        )
    return df

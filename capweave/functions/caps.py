"""Column expressions for the supported definitions of market capitalisation.

The vendor flags a bid-ask midpoint with a negative price. Price tables report shares in thousands,
while the panel reports individual shares; a market cap inherits the unit of its input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from capweave.functions.columns import ColumnOrName, as_column

SHARES_PER_UNIT = 1000


def shares_from_thousands(thousands: ColumnOrName = "shrout") -> Column:
    """Convert a price table's share count from thousands to individual shares."""
    return as_column(thousands) * SHARES_PER_UNIT


def signed_cap(
    price: ColumnOrName = "altprc", shares: ColumnOrName = "shrout"
) -> Column:
    """Return shares times last known price. The result is negative for a bid-ask midpoint."""
    return as_column(shares) * as_column(price)


def plain_cap(price: ColumnOrName = "prc", shares: ColumnOrName = "shrout") -> Column:
    """Return shares times the absolute closing price."""
    return F.abs(price) * as_column(shares)


def adjusted_price(
    price: ColumnOrName = "prc", factor: ColumnOrName = "cfacpr"
) -> Column:
    """Return the absolute price adjusted for splits and spin-offs."""
    return F.try_divide(F.abs(price), factor)


def adjusted_shares(
    shares: ColumnOrName = "shrout", factor: ColumnOrName = "cfacshr"
) -> Column:
    """Return the split-adjusted share count."""
    return as_column(shares) * as_column(factor)


def adjusted_cap(shares: ColumnOrName = "shrout") -> Column:
    """Return adjusted price times adjusted shares; differs from ``plain_cap`` before a spin-off."""
    return adjusted_price() * adjusted_shares(shares)


def free_float_cap(cap: ColumnOrName, float_factor: ColumnOrName = "iwf") -> Column:
    """Return the free-float market cap. A null float factor defaults to 1."""
    return as_column(cap) * F.coalesce(float_factor, F.lit(1.0))

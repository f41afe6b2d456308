"""Delisting adjustments for the return in a security's final month.

Delisting returns are often missing from vendor data, and ignoring them biases index returns
upward. The imputed values follow Bali, Engle and Murray, *Empirical Asset Pricing* (2016),
chapter 7.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from capweave.functions.columns import ColumnOrName, as_column

# Codes for performance-related delistings, and the return imputed for them.
PERFORMANCE_CODES = (500, 520, *range(551, 575), 580, 584)
PERFORMANCE_RETURN = -0.3
# Codes of 200 and above indicate a delisting; lower codes indicate an active listing.
MIN_DELISTING_CODE = 200
TOTAL_LOSS = -1.0


def is_performance_delisting(code: ColumnOrName = "dlstcd") -> Column:
    """Return true if the security was delisted for poor performance."""
    return as_column(code).isin(*PERFORMANCE_CODES)


def assumed_delisting_return(
    code: ColumnOrName = "dlstcd", other_return: float | None = TOTAL_LOSS
) -> Column:
    """Return the value to impute for a missing delisting return.

    ``other_return`` applies to delistings for any reason other than poor performance;
    pass None to leave their return null.
    """
    is_delisted = as_column(code) >= MIN_DELISTING_CODE
    return F.when(is_performance_delisting(code), PERFORMANCE_RETURN).when(
        is_delisted, other_return
    )


def imputed_return(
    ret: ColumnOrName = "ret",
    delisting_return: ColumnOrName = "dlret",
    code: ColumnOrName = "dlstcd",
    other_return: float | None = TOTAL_LOSS,
) -> Column:
    """Coalesce the monthly, delisting and imputed returns in that order, without compounding."""
    return F.coalesce(
        ret, delisting_return, assumed_delisting_return(code, other_return)
    )


def additive_return(
    ret: ColumnOrName = "ret", delisting_return: ColumnOrName = "dlret"
) -> Column:
    """Add any delisting return to ``ret``. If ``ret`` is null, use a non-zero delisting return."""
    adjustment = F.coalesce(delisting_return, F.lit(0.0))
    return F.coalesce(as_column(ret) + adjustment, F.nullif(adjustment, F.lit(0.0)))


def return_treatments() -> dict[str, Column]:
    """Map each delisting treatment to its expression over ``ret``, ``dlret`` and ``dlstcd``."""
    return {
        "none": F.col("ret"),
        "performance": imputed_return(other_return=None),
        "imputed": imputed_return(),
        "additive": additive_return(),
    }

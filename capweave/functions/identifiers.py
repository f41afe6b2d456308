"""CUSIP check digits, for matching eight-character CUSIPs to nine-character ones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from capweave.functions.columns import ColumnOrName, as_column

# Valid CUSIP characters. Each character's numeric value is its index in this string.
CUSIP_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ*@#"
CUSIP_STEM_LENGTH = 8


def _digit_sums_by_code_point(factor: int) -> Column:
    """Build an array mapping code points to the digit sum of ``factor * value``; null if invalid."""
    digit_sums = {
        ord(char): sum(divmod(factor * value, 10))
        for value, char in enumerate(CUSIP_ALPHABET)
    }
    entries = (
        str(digit_sums.get(code_point, "NULL"))
        for code_point in range(max(digit_sums) + 1)
    )
    return F.expr(f"array({', '.join(entries)})")


def cusip_check_digit(cusip8: ColumnOrName) -> Column:
    """Compute the check digit; null unless the input is exactly eight valid CUSIP characters."""
    cusip8 = as_column(cusip8)
    digit_sums = _digit_sums_by_code_point(1)
    doubled_digit_sums = _digit_sums_by_code_point(2)
    checksum = sum(
        F.get(
            digit_sums if position % 2 else doubled_digit_sums,
            F.ascii(cusip8.substr(position, 1)),
        )
        for position in range(1, CUSIP_STEM_LENGTH + 1)
    )
    return F.when(F.length(cusip8) == CUSIP_STEM_LENGTH, F.pmod(-checksum, F.lit(10)))


def cusip9(cusip8: ColumnOrName) -> Column:
    """Append the check digit to an eight-character CUSIP; null if the input is invalid."""
    return F.concat(cusip8, cusip_check_digit(cusip8).cast("string"))

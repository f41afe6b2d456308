"""Statistical expressions. Aggregates are combined map-side, so skewed keys add no extra cost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from capweave.functions.columns import ColumnOrName, as_column

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# 2**16 HyperLogLog registers give distinct counts a standard error of 0.4%, at 64 KB per sketch.
SKETCH_BITS = 16
# The relative rank error of an approximate quantile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1000
# Every positive double is greater than 2**-1075.
_MIN_EXPONENT = -1075


def log_bin(value: ColumnOrName, bins_per_doubling: int) -> Column:
    """Return an order-preserving, log-scale histogram bin index without needing the value range.

    Bins have equal relative width, so the range of doubles bounds the number of bins.
    """
    shifted_log2 = F.log2(F.abs(value)) - _MIN_EXPONENT
    return F.coalesce(
        (F.signum(value) * shifted_log2 * bins_per_doubling).cast("int"), F.lit(0)
    )


def total(value: ColumnOrName) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Compute the weighted mean of rows with both inputs non-null; null if weights sum to 0."""
    value = as_column(value)
    weight = as_column(weight)
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def strict_weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Compute the weighted mean; null if any value or weight is null."""
    return F.when(
        pair_count(value, weight) == F.count("*"), weighted_mean(value, weight)
    )


def pair_count(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Count the rows where both values are non-null."""
    return F.regr_count(a, b)


def has_multiple_values(value: ColumnOrName) -> Column:
    """Return true if the values differ. Unlike a variance check, this has no rounding error."""
    return F.min(value) < F.max(value)


def correlation(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Compute Pearson correlation over non-null pairs; null if either side is constant on them."""
    a, b = as_column(a), as_column(b)
    both_vary = has_multiple_values(F.when(b.isNotNull(), a)) & has_multiple_values(
        F.when(a.isNotNull(), b)
    )
    denominator = F.sqrt(F.regr_sxx(a, b)) * F.sqrt(F.regr_syy(a, b))
    corr = F.try_divide(F.regr_sxy(a, b), denominator)
    return F.when(both_vary, F.when(F.abs(corr) > 1, F.signum(corr)).otherwise(corr))


def approx_distinct(value: ColumnOrName) -> Column:
    """Estimate the number of distinct integers or strings with a HyperLogLog sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, SKETCH_BITS))


def approx_quantiles(value: ColumnOrName, quantiles: Sequence[float]) -> Column:
    """Return an array of approximate quantiles, each an observed value (no interpolation)."""
    return F.percentile_approx(value, list(quantiles), RANK_ACCURACY)

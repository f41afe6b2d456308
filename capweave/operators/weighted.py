"""Weighted means and standard deviations. Rows with a null group key are not aggregated."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capweave.functions import stats
from capweave.functions.columns import all_not_null, alias_columns
from capweave.operators.groups import with_group_aggregates

ANCHOR_BITS = 18


def weighted_means(
    df: DataFrame,
    value: str,
    weight: str,
    by: Sequence[str] = (),
    name: str = "weighted_mean",
) -> DataFrame:
    """Return each group's weighted mean and count of rows with a value and weight (``n_used``)."""
    return (
        df.filter(all_not_null(by))
        .groupBy(*by)
        .agg(
            stats.pair_count(value, weight).alias("n_used"),
            stats.weighted_mean(value, weight).alias(name),
        )
    )


def with_weighted_mean(
    df: DataFrame,
    value: str,
    weight: str,
    by: Sequence[str],
    name: str = "weighted_mean",
) -> DataFrame:
    """Add the group's weighted mean to every row, ignoring null values and weights."""
    sum_exprs = {
        "_products": F.sum(F.col(value) * F.col(weight)),
        "_weights": F.sum(F.when(F.col(value).isNotNull(), F.col(weight))),
    }
    with_sums_df = with_group_aggregates(df, by, sum_exprs)
    return with_sums_df.withColumn(name, F.try_divide("_products", "_weights")).drop(
        *sum_exprs
    )


def weighted_deviations(
    df: DataFrame, value: str, weight: str, by: Sequence[str], ddof: Mapping[str, int]
) -> DataFrame:
    """Return each group's ``n_used``, ``weighted_mean`` and a standard deviation per ``ddof`` key.

    Only rows with a value and a non-negative weight are used. A naive sum of squares suffers
    catastrophic cancellation when values are close together, so rows are bucketed by their leading
    bits and aggregated map-side into moments about that anchor. Only these partial aggregates are
    shuffled and merged. The range of doubles bounds the number of buckets per group.
    """
    x = F.col(value).cast("double")
    w = F.col(weight).cast("double")
    # Veltkamp splitting: rounding in this product is used to discard the low-order bits.
    scaled = x * (2.0 ** (53 - ANCHOR_BITS) + 1)
    anchor = scaled - (scaled - x)
    residual = x - anchor
    valid_df = df.select(*by, value, weight).dropna().filter(w >= 0)
    partials_df = valid_df.groupBy(*by, anchor.alias("_anchor")).agg(
        F.count("*").alias("_n"),
        F.sum(w).alias("_weight"),
        stats.weighted_mean(residual, w).alias("_gap"),
        F.sum(w * residual * residual).alias("_squares"),
        stats.has_multiple_values(F.when(w > 0, x)).alias("_varies"),
    )

    window = Window.partitionBy(*by)
    offset = F.expr("_anchor - _origin + _gap")
    centred_df = partials_df.withColumn(
        "_origin", F.max_by("_anchor", "_weight").over(window)
    ).withColumn(
        "_shift",
        F.try_divide(
            F.sum(offset * F.col("_weight")).over(window), F.sum("_weight").over(window)
        ),
    )
    within_sum_squares = F.expr(
        "IF(_varies, greatest(_squares - _weight * _gap * _gap, 0), 0)"
    )
    sum_squares = F.sum(
        within_sum_squares + F.col("_weight") * (offset - F.col("_shift")) ** 2
    )
    n = F.sum("_n")
    return centred_df.groupBy(*by).agg(
        F.zeroifnull(n).alias("n_used"),
        F.expr("max(_origin + _shift) AS weighted_mean"),
        *alias_columns(
            {
                name: _std_from_squares(sum_squares, F.sum("_weight"), n, ddof[name])
                for name in ddof
            }
        ),
    )


def weighted_std(value: str, weight: str, mean: str, ddof: int = 1) -> Column:
    """Aggregate the weighted standard deviation about a known mean; null if count <= ``ddof``."""
    deviation = F.col(value) - F.col(mean)
    return _std_from_squares(
        F.sum(F.col(weight) * deviation * deviation), F.sum(weight), F.count("*"), ddof
    )


def _std_from_squares(
    sum_squares: Column, total_weight: Column, n: Column, ddof: int
) -> Column:
    """Compute the standard deviation from a weighted sum of squared deviations.

    The total weight is scaled by ``(n - ddof) / n``, so equal weights give the unweighted result.
    """
    return F.when(
        n > ddof, F.sqrt(F.try_divide(sum_squares, total_weight * (n - ddof) / n))
    )

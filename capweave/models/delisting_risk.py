"""Probability that a security is delisted for poor performance within a year.

The model is a logistic regression on distress features derived from the security's recent prices.
Adjustment factors are never used, because they are restated after later corporate actions.

For training, features are rounded to a coarse grid. A single pass aggregates the training rows to a
count per grid cell, so the optimiser only iterates over those weighted cells. Scoring uses the
unrounded features.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capweave.functions.delisting import is_performance_delisting
from capweave.operators.ordering import with_running_totals
from capweave.sources.scratch import materialize

HORIZON_DAYS = 365
REGULARISATION = 1e-3
MAX_ITERATIONS = 30
TOLERANCE = 1e-4

_TRAILING_YEAR_WINDOW = "OVER (PARTITION BY permno ORDER BY date ROWS 11 PRECEDING)"


class Feature(NamedTuple):
    """A feature's SQL expression, its default value for nulls, and its grid step size."""

    sql: str
    neutral: float
    step: float


FEATURES = {
    "log_price": Feature("ln(price)", 2.5, 0.5),
    "log_cap": Feature("ln(price * shrout)", 11.0, 0.5),
    "log_volatility": Feature(
        f"ln(avg(abs(ret)) {_TRAILING_YEAR_WINDOW} + 0.01D)", -2.5, 0.1
    ),
    "drawdown": Feature(
        f"try_divide(price, max(price) {_TRAILING_YEAR_WINDOW})", 1.0, 0.1
    ),
}


@dataclass(frozen=True)
class RiskModel:
    """A fitted logistic regression, with coefficients keyed by feature name."""

    intercept: float
    coefficients: Mapping[str, float]

    def risk(self) -> Column:
        """Return the predicted probability of label 1, computed from the feature columns."""
        terms = (F.col(name) * coef for name, coef in self.coefficients.items())
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def build_labelled_features(prices: DataFrame, delistings: DataFrame) -> DataFrame:
    """Compute the features and ``label`` for each price row. Only the label uses future data."""
    performance_delistings = delistings.filter(is_performance_delisting()).select(
        "permno", "dlstdt"
    )
    with_price = prices.withColumn("price", F.expr("abs(coalesce(prc, altprc))"))
    return with_price.join(performance_delistings, "permno", "left").selectExpr(
        "permno",
        "date",
        f"IF(datediff(dlstdt, date) BETWEEN 1 AND {HORIZON_DAYS}, 1, 0) AS label",
        *(
            f"coalesce({sql}, {default}D) AS {name}"
            for name, (sql, default, _) in FEATURES.items()
        ),
    )


def fit_risk_model(training: DataFrame) -> RiskModel:
    """Fit the model on ``build_labelled_features`` rows. Empty input gives a constant 0.5 risk."""
    grid = {
        name: F.rint(F.col(name) / step) * step for name, (*_, step) in FEATURES.items()
    }
    counts = materialize(training.withColumns(grid).groupBy(*FEATURES, "label").count())
    if counts.isEmpty():
        return RiskModel(0.0, {})
    assembled = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(counts)
    model = LogisticRegression(
        family="binomial",
        weightCol="count",
        regParam=REGULARISATION,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    ).fit(assembled)
    return RiskModel(
        model.intercept, dict(zip(FEATURES, model.coefficients.toArray().tolist()))
    )


def compute_auc(scored: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC, returning one row with ``n_rows``, ``n_delisted`` and ``auc``.

    ``auc`` is the fraction of (positive, negative) pairs in which the positive row has the higher
    ``risk``, with ties counting as half. It uses cumulative counts to avoid generating the pairs.
    """
    counts = scored.groupBy("risk").agg(
        F.expr("count_if(label = 1) AS hits"), F.expr("count_if(label = 0) AS misses")
    )
    ranked = with_running_totals(
        materialize(counts), [], ["risk"], {"misses_so_far": "misses"}
    )
    concordant_pairs = "sum(hits * (misses_so_far - misses / 2))"
    return ranked.selectExpr(
        "coalesce(sum(hits + misses), 0) AS n_rows",
        "coalesce(sum(hits), 0) AS n_delisted",
        f"try_divide({concordant_pairs}, double(sum(hits)) * sum(misses)) AS auc",
    )

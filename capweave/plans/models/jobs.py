"""Jobs that fit models to the securities and indices."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from capweave.functions.dates import DateLike, in_date_range
from capweave.indices import market, segments
from capweave.models import delisting_risk, market_model, replication
from capweave.plans import inputs
from capweave.plans.inputs import EXTRACT_END, EXTRACT_START
from capweave.sources.scratch import materialize
from capweave.sources.tables import read_source, store_table

logger = logging.getLogger(__name__)


def security_benchmark_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlate each security's returns with the official value-weighted market return.

    One row per security; null if there are too few observations or either series is constant.
    """
    benchmark = market.official_series(read_source(spark, source_dir, "msix"))
    return market_model.compute_market_correlations(
        read_source(spark, source_dir, "msf"), benchmark
    )


def market_beta_model(
    spark: SparkSession,
    source_dir: str,
    start: DateLike = EXTRACT_START,
    end: DateLike = EXTRACT_END,
) -> DataFrame:
    """Estimate each security's alpha and beta against the rebuilt value-weighted index.

    One row per security with at least three valid monthly observations, including goodness of fit.
    """
    panel = inputs.panel(spark, source_dir, start, end)
    return market_model.fit_market_models(panel, market.value_weighted_index(panel))


def benchmark_replication_model(
    spark: SparkSession,
    source_dir: str,
    start: DateLike = EXTRACT_START,
    end: DateLike = EXTRACT_END,
) -> DataFrame:
    """Fit the long-only portfolio of industry indices that best tracks the official market return.

    One row per industry. The weights sum to 1, and ``tracking_error`` is measured in sample.
    """
    industries = segments.industry_indices(inputs.panel(spark, source_dir, start, end))
    target = read_source(spark, source_dir, "msix").selectExpr(
        "caldt AS date", "vwretd AS target"
    )
    return replication.fit_tracking_portfolio(industries, "industry", "vwretd", target)


def delisting_risk_model(
    spark: SparkSession,
    source_dir: str,
    data_dir: str | None = None,
    train_until: DateLike = "2004-12-31",
    start: DateLike = "2006-01-01",
    end: DateLike = EXTRACT_END,
) -> DataFrame:
    """Train a model to predict delisting due to failure within a year, and score a later period.

    Labels look one year ahead, so leave a year between ``train_until`` and ``start`` to avoid
    leakage. The AUC on the scored rows is logged and written to ``delisting_risk_quality``.
    """
    prices = read_source(spark, source_dir, "msf").filter(
        in_date_range("date", None, end)
    )
    delistings = read_source(spark, source_dir, "msedelist")
    features = materialize(delisting_risk.build_labelled_features(prices, delistings))
    model = delisting_risk.fit_risk_model(
        features.filter(in_date_range("date", None, train_until))
    )
    holdout = features.filter(in_date_range("date", start, end))
    predictions = holdout.select("permno", "date", "label", model.risk().alias("risk"))
    metrics = delisting_risk.compute_auc(predictions)
    metrics_row = store_table(metrics, data_dir, "delisting_risk_quality").first()
    logger.info("delisting risk on the scored rows: %s", metrics_row.asDict())
    return predictions

"""Tests validating the fitted models against optimality conditions and held-out data."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark.sql import functions as F

from capweave.models import delisting_risk
from capweave.models.replication import solve_min_norm_weights
from capweave.plans.catalog import build_sql_statement
from capweave.plans.models.jobs import benchmark_replication_model, delisting_risk_model
from capweave.sources.tables import read_source, read_table
from tests.support import assert_rows_equal, connect_duckdb, table, write_sources


def assert_optimal_weights(active_returns: np.ndarray, weights: np.ndarray) -> None:
    """Assert that the weights are feasible and no shift towards one component lowers the error."""
    assert weights.min() >= 0
    assert weights.sum() == pytest.approx(1)
    residual = active_returns @ weights
    assert (active_returns.T @ residual).min() >= residual @ residual - 1e-10 * (
        active_returns**2
    ).sum()


@settings(deadline=None, max_examples=300, derandomize=True)
@given(
    arrays(
        float,
        array_shapes(min_dims=2, max_dims=2, max_side=8),
        elements=st.integers(-9, 9),
    )
)
def test_min_norm_weights_are_optimal_including_degenerate_inputs(active_returns):
    assert_optimal_weights(
        active_returns, solve_min_norm_weights(active_returns.T @ active_returns)
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_industry_weights_are_optimal(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    connection = connect_duckdb(source_dir)
    indices = connection.sql(build_sql_statement("industry_indices")).df()
    returns = indices.pivot(index="date", columns="industry", values="vwretd").fillna(0)
    benchmark = (
        connection.sql("SELECT caldt, vwretd FROM msix")
        .df()
        .set_index("caldt")["vwretd"]
    )
    active_returns = returns.sub(benchmark, axis=0).dropna()

    portfolio = (
        benchmark_replication_model(spark, source_dir).orderBy("industry").toPandas()
    )

    assert portfolio["industry"].tolist() == active_returns.columns.tolist()
    assert set(portfolio["n_dates"]) == {len(active_returns)}
    assert_optimal_weights(active_returns.to_numpy(), portfolio["weight"].to_numpy())
    error = np.sqrt(
        np.mean((active_returns.to_numpy() @ portfolio["weight"].to_numpy()) ** 2)
    )
    assert portfolio["tracking_error"].to_numpy() == pytest.approx(error)


def test_replication_is_empty_without_benchmark(spark, tmp_path):
    source_dir = write_sources(
        tmp_path,
        msf=[(1, 1, "2000-01-31")],
        msenames=[(1, "2000-01-01", "2000-12-31", 10, 1, 2000)],
    )
    assert benchmark_replication_model(spark, source_dir).isEmpty()


def test_delisting_risk_has_high_auc_on_held_out_years(spark, medium_dir, tmp_path):
    scored = delisting_risk_model(spark, medium_dir, str(tmp_path)).toPandas()

    labels_sql = """
        SELECT permno, date, coalesce(dlstdt - date BETWEEN 1 AND 365
            AND (dlstcd IN (500, 520, 580, 584) OR dlstcd BETWEEN 551 AND 574), false)::INT
        FROM msf LEFT JOIN msedelist USING (permno) WHERE year(date) BETWEEN 2006 AND 2022
    """
    actual_labels = scored[["permno", "date", "label"]].itertuples(index=False)
    assert_rows_equal(
        actual_labels, connect_duckdb(medium_dir).sql(labels_sql).fetchall()
    )
    assert scored["risk"].between(0, 1).all()
    assert scored["risk"].nunique() > 0.95 * len(scored)

    positives, negatives = (
        scored["risk"][scored["label"] == label].to_numpy() for label in (1, 0)
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert auc > 0.85
    report = read_table(spark, tmp_path, "delisting_risk_quality")
    assert_rows_equal(report, [(len(scored), len(positives), float(auc))])


def test_features_have_no_lookahead_bias(spark, awkward_dir):
    prices = read_source(spark, awkward_dir, "msf")
    delistings = read_source(spark, awkward_dir, "msedelist")
    before_cutoff = F.year("date") <= 1990
    point_in_time_prices = prices.where(before_cutoff).drop("cfacshr", "cfacpr")
    assert_rows_equal(
        delisting_risk.build_labelled_features(prices, delistings)
        .where(before_cutoff)
        .drop("label"),
        delisting_risk.build_labelled_features(
            point_in_time_prices, delistings.limit(0)
        ).drop("label"),
    )


@pytest.mark.parametrize("history", [[], [(1, 1, "2000-01-31")]])
def test_delisting_risk_is_valid_with_insufficient_training_data(
    spark, tmp_path, history
):
    source_dir = write_sources(tmp_path, msf=[*history, (1, 1, "2010-01-29")])
    [row] = delisting_risk_model(spark, source_dir).collect()
    assert 0 <= row.risk <= 1


def test_auc_gives_half_credit_for_tied_scores(spark):
    scored = table(
        spark, "risk double, label int", [(0.1, 0), (0.5, 0), (0.5, 1), (0.9, 1)]
    )
    assert_rows_equal(delisting_risk.compute_auc(scored), [(4, 2, 3.5 / 4)])

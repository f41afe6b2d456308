"""Tests for exact weighted quantiles against NumPy and for approximate quantile error bounds."""

from __future__ import annotations

import numpy as np
import pytest

from capweave.operators import quantiles
from capweave.operators.quantiles import QuantileSpec
from tests.support import assert_rows_equal, table

SCHEMA = "g int, x double, w double"
FRACTIONS = [0.0, 0.01, 0.25, 0.5, 0.9, 1.0]


def test_weighted_quantiles_match_known_values(spark):
    df = table(
        spark, SCHEMA, [(0, 1, 1), (0, 2, 1), (0, 3, 4), (0, None, 1), (0, 9, -1)]
    )
    specs = {"min": 0, "q25": 0.25, "median": 0.5, "max": 1}
    assert_rows_equal(
        quantiles.weighted_quantiles(df, "x", "w", specs), [(3, 1.0, 2.0, 2.6, 3.0)]
    )


@pytest.mark.usefixtures("either_size")
def test_groups_with_ties_and_zero_weights_match_numpy_interpolation(spark):
    rng = np.random.default_rng(3)
    rows, expected = [], []
    for group, size in enumerate([400, *range(2, 30)]):
        samples = zip(
            rng.integers(0, 6, size).tolist(), rng.choice([0, 1, 1, 4], size).tolist()
        )
        pairs = sorted([*samples, (3, 2)])
        values, weights = np.array(pairs).T
        positions = (weights.cumsum() - weights / 2) / weights.sum()
        rows += [(group, *pair) for pair in pairs]
        expected.append(
            (group, len(pairs), *np.interp(FRACTIONS, positions, values).tolist())
        )
    specs = {f"q{i}": q for i, q in enumerate(FRACTIONS)}
    result = quantiles.weighted_quantiles(
        table(spark, SCHEMA, rows), "x", "w", specs, ["g"]
    )
    assert_rows_equal(result, expected)


@pytest.mark.usefixtures("either_size")
def test_old_style_with_equal_weights_matches_numpy_quantile(spark):
    values = np.random.default_rng(4).integers(0, 40, 101).tolist()
    specs = {f"q{i}": QuantileSpec(q, old_style=True) for i, q in enumerate(FRACTIONS)}
    df = table(spark, "x int", [(value,) for value in values])
    expected = (len(values), *np.quantile(values, FRACTIONS).tolist())
    assert_rows_equal(quantiles.weighted_quantiles(df, "x", None, specs), [expected])


def test_undefined_interpolation_positions_return_null(spark):
    df = table(spark, SCHEMA, [(1, 5, 2), (2, 5, 0), (2, 6, 0)])
    specs = {"new": QuantileSpec(0.5), "old": QuantileSpec(0.5, old_style=True)}
    result = quantiles.weighted_quantiles(df, "x", "w", specs, ["g"])
    assert_rows_equal(result, [(1, 1, 5.0, None), (2, 2, None, None)])


@pytest.mark.parametrize("q", [-0.01, 1.01, float("nan")])
def test_rejects_quantile_outside_unit_interval(spark, q):
    df = table(spark, SCHEMA, [])
    with pytest.raises(ValueError, match="between 0 and 1"):
        quantiles.weighted_quantiles(df, "x", "w", {"q": q})
    with pytest.raises(ValueError, match="between 0 and 1"):
        quantiles.approx_weighted_quantiles(df, "x", "w", [q])


def test_bands_are_smoothed_and_scaled(spark):
    df = table(
        spark, SCHEMA, [(date, date * x, 1) for date in (1, 2, 4) for x in (1, 3)]
    )
    bands = quantiles.quantile_bands(
        df, "x", "w", "g", (0, 1), window=2, min_count=1, scale=10
    )
    assert_rows_equal(
        bands, [(1, 10.0, 20.0, 30.0), (2, 15.0, 30.0, 45.0), (4, 30.0, 60.0, 90.0)]
    )


@pytest.mark.parametrize("by", [["g"], []])
def test_approx_quantiles_meet_rank_error_bound_for_clustered_values(spark, by):
    rng = np.random.default_rng(5)
    clustered = 1 + rng.random(500) * rng.choice([1e-5, 1e-12], 500)
    values = np.concatenate(
        [clustered, rng.standard_cauchy(500), rng.integers(-1, 2, 500)]
    )
    weights = rng.lognormal(0, 2, 1500)
    groups = np.repeat([0, 1, 2], 500)
    df = table(spark, SCHEMA, zip(groups.tolist(), values.tolist(), weights.tolist()))

    estimates = quantiles.approx_weighted_quantiles(
        df, "x", "w", FRACTIONS, by, 0.001
    ).collect()

    assert len(estimates) == len(FRACTIONS) * (3 if by else 1)
    for row in estimates:
        group_weights = weights * (groups == row.g if by else 1)
        assert row.n_used == np.count_nonzero(group_weights)
        assert (
            group_weights[values < row.estimate].sum() / group_weights.sum()
            <= row.quantile + 0.001
        )
        assert (
            group_weights[values <= row.estimate].sum() / group_weights.sum()
            >= row.quantile - 0.001
        )

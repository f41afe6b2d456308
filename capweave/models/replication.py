"""Fit the fixed-weight, long-only portfolio of indices that minimises benchmark tracking error.

Because the weights sum to 1, the portfolio's active return is the weighted sum of its components'
active returns. Spark therefore aggregates all dates into the Gram matrix of active returns, and the
weights are solved from that small matrix alone.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from capweave.sources.scratch import materialize

MAX_COMPONENTS = 1000
CONVERGENCE_TOLERANCE = 1e-13


def fit_tracking_portfolio(
    returns: DataFrame, component: str, ret: str, target: DataFrame
) -> DataFrame:
    """Return each component's ``weight``, with the portfolio's ``n_dates`` and ``tracking_error``.

    ``returns`` has one row per component and date; missing returns are treated as 0. ``target``
    has the columns ``date`` and ``target``. The result is empty if the inputs share no dates.
    """
    returns = materialize(
        returns.selectExpr(f"{component} AS component", "date", f"{ret} AS ret")
    )
    component_rows = (
        returns.select("component")
        .distinct()
        .sort("component")
        .take(MAX_COMPONENTS + 1)
    )
    if len(component_rows) > MAX_COMPONENTS:
        raise ValueError(f"cannot mix more than {MAX_COMPONENTS} values of {component}")
    components = F.lit([row.component for row in component_rows]).cast(
        ArrayType(returns.schema["component"].dataType)
    )

    active_returns = _compute_active_returns(returns, target, components)
    weights = F.lit(
        solve_min_norm_weights(
            _compute_gram_matrix(active_returns, len(component_rows))
        ).tolist()
    ).cast("array<double>")
    residual_sql = "aggregate(zip_with(gaps, mix, (gap, share) -> gap * share), 0D, (a, b) -> a + b)"
    fit_stats = active_returns.withColumn("mix", weights).selectExpr(
        "count(*) AS n_dates", f"sqrt(avg(pow({residual_sql}, 2))) AS tracking_error"
    )
    component_weights = F.inline(F.arrays_zip(components, weights)).alias(
        component, "weight"
    )
    portfolio = fit_stats.filter("n_dates > 0").select("*", component_weights)
    return portfolio.select(component, "n_dates", "weight", "tracking_error")


def solve_min_norm_weights(gram: np.ndarray) -> np.ndarray:
    """Return the non-negative weights that sum to 1 and minimise ``w @ gram @ w``.

    Uses Wolfe's minimum-norm-point algorithm (1976): add the best-scoring component to the active
    set, then step towards that set's affine minimiser, dropping components whose weight reaches 0.
    """
    n_components = len(gram)
    weights = np.zeros(n_components)
    if n_components == 0:
        return weights
    weights[gram.diagonal().argmin()] = 1.0
    best_loss = gram.diagonal().min()
    while best_loss > 0:
        descent_scores = (best_loss - gram @ weights) / np.sqrt(gram.diagonal())
        candidate = _descend(gram, weights, newcomer=descent_scores.argmax())
        candidate_loss = candidate @ gram @ candidate
        if not candidate_loss < best_loss * (1 - CONVERGENCE_TOLERANCE):
            break
        weights, best_loss = candidate, candidate_loss
    return weights


def _descend(gram: np.ndarray, weights: np.ndarray, newcomer: int) -> np.ndarray:
    active = weights > 0
    active[newcomer] = True
    while True:
        affine_weights = np.zeros_like(weights)
        affine_weights[active] = _solve_affine_weights(gram[np.ix_(active, active)])
        negative = np.flatnonzero(affine_weights < 0)
        if len(negative) == 0:
            return affine_weights
        step_sizes = weights[negative] / (weights[negative] - affine_weights[negative])
        weights = np.maximum(
            weights + step_sizes.min() * (affine_weights - weights), 0.0
        )
        active[negative[step_sizes.argmin()]] = False


def _solve_affine_weights(gram: np.ndarray) -> np.ndarray:
    """Return the optimal weights that sum to 1, allowing negative weights."""
    # Adding a constant to every entry keeps the system solvable without changing the optimum.
    # Scaling improves conditioning when components differ widely in magnitude.
    shifted = gram + gram.diagonal().min()
    scale = 1 / np.sqrt(shifted.diagonal())
    weights = (
        scale * np.linalg.lstsq(shifted * np.outer(scale, scale), scale, rcond=None)[0]
    )
    return weights / weights.sum()


def _compute_active_returns(
    returns: DataFrame, target: DataFrame, components: Column
) -> DataFrame:
    """Build the ``gaps`` array (component return minus target) for each date that has a target."""
    by_component = F.expr(
        "map_from_entries(collect_list(struct(component, ret))) AS returns"
    )
    per_date = returns.groupBy("date").agg(by_component).join(target.dropna(), "date")
    active_returns_sql = (
        "transform(components, c -> coalesce(returns[c], 0) - target) AS gaps"
    )
    return per_date.withColumn("components", components).selectExpr(active_returns_sql)


def _compute_gram_matrix(active_returns: DataFrame, n_components: int) -> np.ndarray:
    sums_sql = ", ".join(f"sum(gap * gaps[{i}])" for i in range(n_components))
    grouped = active_returns.selectExpr(
        "gaps", "posexplode(gaps) AS (position, gap)"
    ).groupBy("position")
    matrix_rows = dict(grouped.agg(F.expr(f"array({sums_sql})")).collect())
    return np.array([matrix_rows[position] for position in sorted(matrix_rows)])

"""Unregularised linear quantile regression, one model per series and service level."""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, zip_with
from pyspark.sql.types import ArrayType

from crestcast.functions.cost import SERVICE_LEVEL_PCT
from crestcast.models.groups import Sample, fit_per_group
from crestcast.operators.features import FEATURES, LABEL
from crestcast.schemas import LONG, DOUBLE, build_schema

# prediction = bias + sum(weights * (features - means) / scales)
MODEL_SCHEMA = build_schema(
    level_pct=DOUBLE,
    n_train=LONG,
    train_loss=DOUBLE,
    means=ArrayType(DOUBLE),
    scales=ArrayType(DOUBLE),
    bias=DOUBLE,
    weights=ArrayType(DOUBLE),
)

_RELATIVE_GAP = 1e-7
_RANK_TOLERANCE = 1e-9
_MAX_STEPS = 200


def fit(
    train: DataFrame,
    keys: Sequence[str],
    level_pcts: Sequence[float] = (SERVICE_LEVEL_PCT,),
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
) -> DataFrame:
    """Fit one model per key and service level, returned as ``MODEL_SCHEMA`` rows."""
    learner = partial(_fit_samples, level_pcts=level_pcts)
    return fit_per_group(train, keys, learner, MODEL_SCHEMA, features, label)


def predict(
    models: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    features: Sequence[str] = FEATURES,
    how: str = "inner",
) -> DataFrame:
    """Join each row to every model for its key, adding the model's metadata and ``forecast``.

    ``how`` is the join type: with "left", rows without a model are kept and get nulls.
    """
    means = col("means")
    scales = col("scales")
    weights = col("weights")
    terms = (
        weights[i] * (col(name) - means[i]) / scales[i]
        for i, name in enumerate(features)
    )
    scored = rows.join(models, list(keys), how).withColumn(
        "forecast", sum(terms, col("bias"))
    )
    return scored.drop("means", "scales", "bias", "weights")


def unscaled_parameters() -> list[Column]:
    """Return a model's ``intercept`` and ``coefficients`` columns in the original feature units."""
    coefficients = zip_with("weights", "scales", lambda weight, scale: weight / scale)
    offsets = zip_with(
        coefficients, "means", lambda coefficient, mean: coefficient * mean
    )
    intercept = aggregate(offsets, col("bias"), lambda acc, offset: acc - offset)
    return [intercept.alias("intercept"), coefficients.alias("coefficients")]


def forecaster(
    samples: Sequence[Sample], level_pcts: Sequence[float] = (SERVICE_LEVEL_PCT,)
) -> Iterator[tuple[Sample, dict]]:
    """Yield a forecast per ``level_pct`` for ``groups.forecast_per_group``. Quantiles may cross."""
    for sample, model in _fit_samples(samples, level_pcts):
        z_scores = (sample.all_x - model["means"]) / model["scales"]
        yield sample, {**model, "forecast": model["bias"] + z_scores @ model["weights"]}


def _fit_samples(
    samples: Sequence[Sample], level_pcts: Sequence[float]
) -> Iterator[tuple[Sample, dict]]:
    for sample, level_pct in product(samples, level_pcts):
        yield sample, _fit_model(sample.x, sample.y, level_pct)


def _fit_model(x: np.ndarray, y: np.ndarray, level_pct: float) -> dict:
    """Standardise the features as in ``series.standardize`` and fit a quantile regression."""
    has_variance = np.ptp(x, axis=0) > 0
    quantile = level_pct / 100
    means = np.where(has_variance, x.mean(axis=0), x[0])
    scales = np.where(has_variance, x.std(axis=0), 1.0)
    design = np.column_stack([np.ones(len(y)), (x - means) / scales])
    solution = solve_quantile_regression(design, y, quantile)
    residual = y - design @ solution
    return {
        "level_pct": level_pct,
        "n_train": len(y),
        "train_loss": np.maximum(quantile * residual, (quantile - 1) * residual).mean(),
        "means": means,
        "scales": scales,
        "bias": solution[0],
        "weights": solution[1:],
    }


def solve_quantile_regression(
    design: np.ndarray, y: np.ndarray, quantile: float
) -> np.ndarray:
    """Minimise the pinball loss by a primal-dual interior point method.

    See Portnoy and Koenker, "The Gaussian Hare and the Laplacian Tortoise" (1997). The residual is
    the difference of two positive ``primal`` variables, and ``dual_slack`` is each dual variable's
    distance from its two bounds. Their inner product, the duality gap, bounds the distance from the
    optimal loss. Solving in an orthonormal basis handles collinear features, or fewer rows than
    features, without special cases.
    """
    basis, singular_values, vt = np.linalg.svd(design, full_matrices=False)
    rank_mask = singular_values > singular_values[0] * _RANK_TOLERANCE
    basis = basis[:, rank_mask]

    coefs = basis.T @ y
    residual = y - basis @ coefs
    initial_mae = np.abs(residual).mean()
    primal = np.stack([np.maximum(residual, 0), np.maximum(-residual, 0)]) + initial_mae
    dual_slack = np.repeat([[quantile], [1 - quantile]], len(y), axis=1)
    tolerance = max(_RELATIVE_GAP * initial_mae * len(y), 1e-12 * np.abs(y).sum())

    for _ in range(_MAX_STEPS):
        duality_gap = (primal * dual_slack).sum()
        if duality_gap <= tolerance:
            break
        ratio = primal / dual_slack
        centering = 0.1 * duality_gap / primal.size / dual_slack - primal
        weight = 1 / ratio.sum(axis=0)
        target = centering[1] - centering[0]
        weighted_basis = basis.T * weight
        delta_coefs = np.linalg.lstsq(weighted_basis @ basis, weighted_basis @ target)[
            0
        ]
        delta_dual = weight * (target - basis @ delta_coefs)
        delta_slack = np.stack([-delta_dual, delta_dual])
        delta_primal = centering - ratio * delta_slack
        step_size = _max_feasible_step(primal, delta_primal)
        coefs += step_size * delta_coefs
        primal += step_size * delta_primal
        dual_slack += _max_feasible_step(dual_slack, delta_slack) * delta_slack

    return vt[rank_mask].T @ (coefs / singular_values[rank_mask])


def _max_feasible_step(values: np.ndarray, direction: np.ndarray) -> float:
    """Return the largest step size, at most 1, that keeps all values positive with a margin."""
    return 0.99 / max(-(direction / values).min(), 0.99)

"""Reference pinball loss and its minimum, computed independently of the library's solvers."""

from itertools import combinations

import numpy as np


def pinball_loss(actual, forecast, quantile=0.95) -> float:
    residual = np.asarray(actual) - np.asarray(forecast)
    return np.maximum(quantile * residual, (quantile - 1) * residual).mean()


def best_constant(actual, quantile=0.95) -> float:
    return np.quantile(actual, quantile, method="inverted_cdf")


def with_intercept(x) -> np.ndarray:
    return np.column_stack([np.ones(len(x)), x])


def least_loss_by_enumeration(design, y, quantile) -> float:
    """Return the exact minimum pinball loss by exhaustive search.

    At least one optimal fit interpolates as many rows as it has coefficients, so it is enough
    to try every row subset of that size.
    """
    row_subsets = map(list, combinations(range(len(y)), design.shape[1]))
    candidate_coefs = (
        np.linalg.lstsq(design[rows], y[rows])[0] for rows in row_subsets
    )
    return min(pinball_loss(y, design @ coefs, quantile) for coefs in candidate_coefs)


def near_least_loss(design, y, quantile=0.95) -> float:
    """Approximate the minimum pinball loss.

    Uses iteratively reweighted least squares (Hunter and Lange, 2000).
    """
    y = np.asarray(y)
    forecast = np.full(len(y), y.mean())
    for _ in range(400):
        scale = np.sqrt(1e-7 + np.abs(y - forecast))
        target = y / scale + (2 * quantile - 1) * scale
        forecast = design @ np.linalg.lstsq(design / scale[:, None], target)[0]
    return pinball_loss(y, forecast, quantile)

"""Distributed linear quantile regression for a few groups of any size, such as a pool's tasks.

The training data stays distributed. In each pass, tasks sum the loss, its gradient and a weighted
Gram matrix over their partition, and only those per-group aggregates are collected.

As in Hunter and Lange's reweighted least squares (2000), the pinball loss is smoothed at zero.
Here that is done with a logarithmic barrier, whose width shrinks as the fit converges. The weights
are then those of Newton's method, which takes about twenty passes instead of a hundred, and each
fit terminates with a guaranteed bound on its optimality gap.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, stddev_pop, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crestcast.functions.cost import SERVICE_LEVEL_PCT, checked_level
from crestcast.models import linear
from crestcast.models.groups import split_batches_by_key, to_matrix
from crestcast.operators.features import FEATURES, LABEL
from crestcast.runtime import materialize

# Tolerances on the optimality gap of the mean loss. The absolute term allows for exact fits.
RELATIVE_GAP = 0.005
ABSOLUTE_GAP = 1e-4

# Near the barrier problem's optimum, the mean loss is within this many widths of the minimum.
_WIDTHS_OF_GAP = 4
_NARROWING = 0.05
_N_STEP_LENGTHS = 6
_RANK_TOLERANCE = 1e-13
_MOST_PASSES = 200


def fit(
    train: DataFrame,
    key: str,
    level_pct: float = SERVICE_LEVEL_PCT,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
) -> DataFrame:
    """Fit one model per value of the string column ``key``, as ``linear.MODEL_SCHEMA`` rows.

    The key must have low cardinality, as all models are kept in memory. Rows containing nulls are
    dropped; every pass uses all remaining rows without shuffling them. Constant or collinear
    features and single-row groups are supported. Raises ``ArithmeticError`` if a fit does not
    converge.
    """
    level_pct, columns = checked_level(level_pct), [*features, label]
    double_cols = (col(name).cast("double") for name in columns)
    rows = materialize(train.select(col(key).alias("group"), *double_cols).dropna())
    moments = (
        rows.groupBy("group")
        .agg(count("*").alias("n_rows"), *_scaling_aggregates(columns))
        .collect()
    )
    solvers = {row.group: _NewtonSolver(row, level_pct) for row in moments}

    for _ in range(_MOST_PASSES):
        unconverged = {
            group: solver for group, solver in solvers.items() if not solver.is_finished
        }
        if not unconverged:
            break
        for group, sums in _aggregate_solver_sums(rows, columns, unconverged):
            solvers[group].advance(sums)
    else:
        raise ArithmeticError(
            f"no fit in {_MOST_PASSES} passes for {', '.join(unconverged)}"
        )

    schema = StructType([train.schema[key], *linear.MODEL_SCHEMA])
    models = [{key: group, **solver.as_model()} for group, solver in solvers.items()]
    table = pa.Table.from_pylist(models, to_arrow_schema(schema))
    return train.sparkSession.createDataFrame(table, schema)


def _scaling_aggregates(columns: Sequence[str]) -> list[Column]:
    """Return aggregates for the means and standard deviations, as in ``series.standardize``.

    Constant columns are centred but not scaled. The same applies to columns that vary only by
    rounding error, which scaling would amplify.
    """
    has_variance = {
        name: F.max(name) - F.min(name) > F.max(F.abs(name)) * 1e-14 for name in columns
    }
    means = (
        when(has_variance[name], avg(name)).otherwise(F.min(name)) for name in columns
    )
    scales = (
        when(has_variance[name], stddev_pop(name)).otherwise(1.0) for name in columns
    )
    return [array(*means).alias("means"), array(*scales).alias("scales")]


class _NewtonSolver:
    """Solver state for one group. Each pass line-searches ``points`` along a Newton direction."""

    def __init__(self, moments: Row, level_pct: float):
        self.n_rows = moments.n_rows
        self.level_pct = level_pct
        self.is_finished = False
        *self.means, label_mean = moments.means
        *self.scales, label_scale = moments.scales
        self.points = np.array([[label_mean, *[0.0] * len(self.means)]])
        self.loss = np.inf
        self.width = label_scale
        self.next_width = label_scale * _NARROWING

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum each point's loss, smoothed loss, negative gradient at both widths, and Hessian."""
        z_scores = (values[:, :-1] - self.means) / self.scales
        design = np.column_stack([np.ones(len(values)), z_scores])
        residual = values[:, -1] - self.points @ design.T
        asymmetry = self.level_pct / 100 - 0.5
        # A residual is the difference of two positive parts; ``smooth_abs`` is their optimal sum.
        widths = self.width, self.next_width
        smooth_abs, next_smooth_abs = (
            2 * width + np.hypot(residual, 2 * width) for width in widths
        )
        weights = self.width / (smooth_abs * (smooth_abs - 2 * self.width))
        return np.column_stack(
            [
                (asymmetry * residual + np.abs(residual) / 2).sum(axis=1),
                (
                    asymmetry * residual
                    + smooth_abs / 2
                    - self.width * np.log(smooth_abs)
                ).sum(axis=1),
                (asymmetry + residual / smooth_abs / 2) @ design,
                (asymmetry + residual / next_smooth_abs / 2) @ design,
                [((design.T * weight) @ design).ravel() for weight in weights],
            ]
        )

    def advance(self, sums: np.ndarray) -> None:
        """Select the best point, then stop if converged or generate the next pass's candidates."""
        sums = sums.reshape(len(self.points), -1)
        n_params = self.points.shape[1]
        best = sums[:, 1].argmin()
        point, self.loss = self.points[best], sums[best, 0] / self.n_rows
        neg_gradients, hessian = np.split(sums[best, 2:].reshape(-1, n_params), [2])
        directions = np.linalg.lstsq(hessian, neg_gradients.T, _RANK_TOLERANCE)[0].T
        decrements = np.sqrt(
            np.abs((neg_gradients * directions).sum(axis=1)) / self.width
        )

        # With a Newton decrement of at most 1, the step yields a dual solution that bounds the gap.
        target_width = (RELATIVE_GAP * self.loss + ABSOLUTE_GAP) / _WIDTHS_OF_GAP
        if self.loss <= ABSOLUTE_GAP or (
            self.width <= target_width and decrements[0] <= 1
        ):
            self.points, self.is_finished = point[None], True
            return
        is_near_optimum = decrements[0] ** 2 <= self.n_rows / 4
        should_shrink = int(is_near_optimum and self.width > target_width)
        if should_shrink:
            self.width = self.next_width
        self.next_width = min(
            max(self.width * _NARROWING, target_width / 2), self.width
        )
        step_sizes = np.geomspace(
            1 / (1 + decrements[should_shrink]), 1, _N_STEP_LENGTHS
        )
        self.points = point + np.outer([0, *step_sizes, 2], directions[should_shrink])

    def as_model(self) -> dict:
        """Return the fitted model as a row of ``linear.MODEL_SCHEMA``."""
        return {
            "level_pct": self.level_pct,
            "n_train": self.n_rows,
            "train_loss": self.loss,
            "means": self.means,
            "scales": self.scales,
            "bias": self.points[0, 0],
            "weights": self.points[0, 1:],
        }


def _aggregate_solver_sums(
    rows: DataFrame, columns: Sequence[str], solvers: Mapping[str, _NewtonSolver]
) -> Iterator[tuple[str, np.ndarray]]:
    """Aggregate each solver's ``sums`` over all rows in its group."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for group, batch in split_batches_by_key(batches, "group"):
            if group in solvers:
                totals[group] += solvers[group].sums(to_matrix(batch, columns)).ravel()
        for group, sums in totals.items():
            cells = np.arange(len(sums))
            yield pa.record_batch(
                {"group": [group] * len(sums), "cell": cells, "value": sums}
            )

    partial_sums = rows.mapInArrow(
        aggregate_partition, "group string, cell long, value double"
    )
    totals = (
        partial_sums.groupBy("group", "cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    for group, group_totals in totals.to_pandas().sort_values("cell").groupby("group"):
        yield group, group_totals["value"].to_numpy()

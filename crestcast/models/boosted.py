"""Gradient-boosted quantile trees, one ensemble per series.

Implements Friedman's gradient boosting (2001) with histogram splits. Training starts from the
optimal constant, and each leaf adds its residual quantile scaled by the learning rate, so the
training loss never increases. There is no subsampling, so fits are deterministic without a seed.
Splits are scale-invariant, so features need no scaling.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import ArrayType

from crestcast.functions.cost import SERVICE_LEVEL_PCT
from crestcast.models import trees
from crestcast.models.groups import Sample, fit_per_group
from crestcast.operators.features import FEATURES, LABEL
from crestcast.schemas import INT, DOUBLE, build_schema


class BoostingParams(NamedTuple):
    """Hyperparameters for one ensemble."""

    n_trees: int = 200
    max_depth: int = 5
    rate: float = 0.05
    level_pct: float = SERVICE_LEVEL_PCT


# ``split_features`` and ``thresholds`` concatenate each tree's internal nodes in heap order, and
# ``leaves`` concatenates their leaf values. ``gains`` and ``n_splits`` hold one total per feature.
MODEL_SCHEMA = build_schema(
    n_trees=INT,
    max_depth=INT,
    base=DOUBLE,
    split_features=ArrayType(INT),
    thresholds=ArrayType(DOUBLE),
    leaves=ArrayType(DOUBLE),
    gains=ArrayType(DOUBLE),
    n_splits=ArrayType(INT),
)


class Ensemble:
    """Training state of an ensemble. The split and leaf arrays have one row per tree."""

    def __init__(
        self,
        base: float,
        bin_lower_bounds: Sequence[np.ndarray],
        settings: BoostingParams,
    ):
        splits_shape = (settings.n_trees, 2**settings.max_depth - 1)
        self.base, self.settings = base, settings
        self.edges = [trees.to_bin_edges(bounds) for bounds in bin_lower_bounds]
        self.feature, self.cut, self.gain = (
            np.full(splits_shape, default) for default in trees.NO_SPLIT
        )
        self.leaves = np.zeros((settings.n_trees, 2**settings.max_depth))

    def as_model(self) -> dict:
        """Return the ensemble as a ``MODEL_SCHEMA`` row."""
        is_split = self.cut < trees.BINS
        n_features = len(self.edges)
        used_features = self.feature[is_split]
        return {
            "n_trees": self.settings.n_trees,
            "max_depth": self.settings.max_depth,
            "base": self.base,
            "split_features": self.feature.ravel().astype(np.int32),
            "thresholds": trees.to_thresholds(
                self.feature, self.cut, self.edges
            ).ravel(),
            "leaves": self.leaves.ravel(),
            "gains": np.bincount(used_features, self.gain[is_split], n_features).astype(
                float
            ),
            "n_splits": np.bincount(used_features, minlength=n_features).astype(
                np.int32
            ),
        }


def fit(
    train: DataFrame,
    keys: Sequence[str],
    settings: BoostingParams = BoostingParams(),
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
) -> DataFrame:
    """Fit one model per key, as a ``MODEL_SCHEMA`` row. Use ``shared`` for unbounded groups."""
    learner = partial(_fit_samples, settings=settings)
    return fit_per_group(train, keys, learner, MODEL_SCHEMA, features, label)


def predict(
    models: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Return rows whose key has a model, with a ``forecast`` bit-identical to ``predict_ensemble``.

    Trees are traversed with native Spark expressions after a regular join, so no Python UDF runs,
    no task has to hold all rows for a key, and ``rows`` may be a streaming DataFrame.
    """
    model_struct = struct(
        "n_trees", "max_depth", "base", "split_features", "thresholds", "leaves"
    )
    inputs = F.array(*(col(name).cast("double") for name in features)).alias(
        "model_inputs"
    )
    joined = rows.select("*", inputs).join(
        models.select(*keys, model_struct.alias("model")), list(keys)
    )
    forecast = _traverse_trees(col("model"), col("model_inputs"))
    return joined.select(*rows.columns, forecast.alias("forecast"))


def _traverse_trees(model: Column, inputs: Column) -> Column:
    """Build the model's prediction expression. Null inputs take the left branch at every split."""
    n_internal = call_function("shiftleft", lit(1), model.max_depth) - 1

    def add_tree(acc: Column, tree: Column) -> Column:
        def descend(node: Column, root: Column) -> Column:
            goes_right = (
                inputs[model.split_features[root + node]]
                >= model.thresholds[root + node]
            )
            return 2 * node + when(goes_right, 2).otherwise(1)

        node = aggregate(
            array_repeat(tree * n_internal, model.max_depth), lit(0), descend
        )
        return acc + model.leaves[tree * (n_internal + 1) + node - n_internal]

    return model.base + aggregate(
        sequence(lit(0), model.n_trees - 1), lit(0.0), add_tree
    )


def to_model_dicts(models: pa.Table) -> list[dict]:
    """Convert ``MODEL_SCHEMA`` rows to the dicts expected by ``predict_ensemble``."""
    return models.to_pandas().to_dict("records")


def _fit_samples(
    samples: Sequence[Sample], settings: BoostingParams
) -> Iterator[tuple[Sample, dict]]:
    return zip(samples, train_ensembles(samples, settings))


def forecaster(
    samples: Sequence[Sample],
    depths: Sequence[int] = (BoostingParams().max_depth,),
    tree_counts: Sequence[int] = (BoostingParams().n_trees,),
    level_pct: float = SERVICE_LEVEL_PCT,
) -> Iterator[tuple[Sample, dict]]:
    """Yield a ``forecast`` per ``max_depth`` and ``n_trees``, for ``groups.forecast_per_group``.

    A smaller ensemble is a prefix of a larger one, so each depth is trained only once.
    """
    for depth in depths:
        settings = BoostingParams(max(tree_counts), depth, level_pct=level_pct)
        for sample, model in _fit_samples(samples, settings):
            for n_trees in tree_counts:
                forecast = predict_ensemble(model, sample.all_x, n_trees)
                yield sample, {
                    "max_depth": depth,
                    "n_trees": n_trees,
                    "forecast": forecast,
                }


def predict_ensemble(
    model: Mapping, x: np.ndarray, n_trees: int | None = None
) -> np.ndarray:
    """Return forecasts using all of the model's trees, or only the first ``n_trees``."""
    arrays = (model[name] for name in ("split_features", "thresholds", "leaves"))
    tree_arrays = (
        np.reshape(array, (model["n_trees"], -1))[:n_trees] for array in arrays
    )
    return model["base"] + trees.sum_leaf_values(
        np.ascontiguousarray(x.T), *tree_arrays
    )


def train_ensembles(samples: Sequence[Sample], settings: BoostingParams) -> list[dict]:
    """Train one model per sample.

    Trees for all samples are grown in one batch, as if they were nodes of one wide tree, because a
    single series is too short to amortise the overhead of an array operation.
    """
    ensembles = [_init_ensemble(sample, settings) for sample in samples]
    bins = np.hstack([trees.to_bins(s.x, e.edges) for s, e in zip(samples, ensembles)])
    residual = np.concatenate([s.y - e.base for s, e in zip(samples, ensembles)])
    sample_ids = np.repeat(
        np.arange(len(samples)), [len(sample.y) for sample in samples]
    )
    n_leaves = len(samples) * 2**settings.max_depth

    for tree in range(settings.n_trees):
        splits, leaf_ids = _grow_trees(bins, sample_ids, residual > 0, settings)
        leaf_values = settings.rate * _compute_group_quantiles(
            residual, leaf_ids, n_leaves, settings.level_pct
        )
        residual -= leaf_values[leaf_ids]
        for model, *tree_arrays in zip(
            ensembles, *splits, leaf_values.reshape(len(samples), -1)
        ):
            (
                model.feature[tree],
                model.cut[tree],
                model.gain[tree],
                model.leaves[tree],
            ) = tree_arrays
    return [ensemble.as_model() for ensemble in ensembles]


def _init_ensemble(sample: Sample, settings: BoostingParams) -> Ensemble:
    quantile_idx = np.arange(trees.BINS) * len(sample.y) // trees.BINS
    bin_lower_bounds = [
        np.unique(column) for column in np.sort(sample.x, axis=0)[quantile_idx].T
    ]
    [base] = _compute_group_quantiles(
        sample.y, np.zeros(len(sample.y), np.intp), 1, settings.level_pct
    )
    return Ensemble(base, bin_lower_bounds, settings)


def _grow_trees(
    bins: np.ndarray,
    sample_ids: np.ndarray,
    is_underforecast: np.ndarray,
    settings: BoostingParams,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Grow one tree per sample, level-wise. Return features, cuts, gains and each row's leaf."""
    n_samples, (n_features, n_rows) = sample_ids[-1] + 1, bins.shape
    row_idx = np.arange(n_rows)
    underforecast_rows = np.flatnonzero(is_underforecast)
    node, levels = sample_ids, []
    for level in range(settings.max_depth):
        shape = (n_samples * 2**level, n_features)
        cells = trees.to_cells(bins, node)
        underforecast_hist = np.unique(
            cells.take(underforecast_rows, axis=1), return_counts=True
        )
        count_rows_before = _make_cumulative_counter(
            cells.ravel(), math.prod(shape) * trees.BINS
        )
        feature, cut, gain = trees.find_best_splits(
            *underforecast_hist, count_rows_before, shape, settings.level_pct / 100
        )
        levels.append([array.reshape(n_samples, -1) for array in (feature, cut, gain)])
        node = 2 * node + (bins.take((feature * n_rows)[node] + row_idx) >= cut[node])
    return [np.hstack(arrays) for arrays in zip(*levels)], node


def _make_cumulative_counter(
    cells: np.ndarray, n_cells: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a cumulative counter from a histogram, or by sorting if it would be mostly empty."""
    if n_cells < 2 * len(cells):
        return trees.make_cumulative_counter(np.bincount(cells, minlength=n_cells))
    sorted_cells = cells.astype(
        np.promote_types(np.min_scalar_type(n_cells), np.uint32)
    )
    sorted_cells.sort()
    return lambda cell: sorted_cells.searchsorted(cell.astype(sorted_cells.dtype))


def _compute_group_quantiles(
    values: np.ndarray, group_ids: np.ndarray, n_groups: int, level_pct: float
) -> np.ndarray:
    """Return each group's nearest-rank ``level_pct`` percentile, or zero for an empty group."""
    sizes = np.bincount(group_ids, minlength=n_groups)
    value_order = values.argsort()
    group_order = value_order[
        group_ids[value_order]
        .astype(np.min_scalar_type(n_groups))
        .argsort(kind="stable")
    ]
    n_above = np.floor(np.round(sizes * (100 - level_pct) / 100, 9)).astype(np.intp)
    quantile_idx = sizes.cumsum() - np.minimum(n_above + 1, np.maximum(sizes, 1))
    return np.where(sizes > 0, values[group_order[quantile_idx]], 0.0)


def feature_importance(
    models: DataFrame, keys: Sequence[str], features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the split count, gain, share of total gain and rank for each model and feature.

    The share is null for a model with no splits. Ties in gain are broken by feature name.
    """
    entries = [
        struct(
            (-col("gains")[index]).alias("descending"),
            lit(name).alias("feature_name"),
            col("n_splits")[index].alias("n_splits"),
            col("gains")[index].alias("gain"),
        )
        for index, name in enumerate(features)
    ]
    model_gain = aggregate("gains", lit(0.0), lambda acc, gain: acc + gain)
    ranked = models.select(
        *keys,
        model_gain.alias("model_gain"),
        posexplode(sort_array(F.array(entries))).alias("index", "entry"),
    )
    return ranked.select(
        *keys,
        "entry.feature_name",
        "entry.n_splits",
        "entry.gain",
        try_divide("entry.gain", "model_gain").alias("gain_share"),
        (col("index") + 1).alias("importance_rank"),
    )

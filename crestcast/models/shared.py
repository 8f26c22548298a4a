"""Distributed gradient-boosted quantile trees for a few groups of any size, such as GPU types.

The training data stays distributed. In each pass, tasks build partial histograms per tree node,
one task merges each node's histograms, and only the chosen split or leaf value is collected.
Histogram size does not depend on a task's row count, so the passes use a few large tasks.

A tree needs one pass per level and one for its leaves. To amortise that to one pass per tree, the
trees are pipelined: a pass picks the root of the newest tree, the second level of the previous
tree, and so on down to the leaves of the oldest unfinished one. Upper levels are thus chosen from
slightly stale gradients, while leaf values always use current residuals, so the training loss
still never increases. Every pass uses all rows.
"""

import math
import zlib
from collections.abc import Collection, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    floor,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from crestcast.models import boosted, trees
from crestcast.models.boosted import BoostingParams, Ensemble
from crestcast.models.groups import split_batches_by_key, to_matrix
from crestcast.operators.features import FEATURES, LABEL
from crestcast.operators.quantiles import band_totals, values_at_ranks
from crestcast.runtime import configured, materialize
from crestcast.schemas import INT, DOUBLE, STRING, build_schema

# Cap on the summed learning rates of concurrently growing trees. Above it their gradients are too
# stale, so ensembles with a high learning rate are grown sequentially.
MAX_RATE_IN_FLIGHT = 1 / 3

_TREES_PER_CHECKPOINT = 10

# Below the minimum, task startup overhead dominates. The task count does not affect the models.
_FEWEST_ROWS_PER_TASK = 10_000
_MOST_ROWS_PER_TASK = 4_000_000

# Number of histogram-building map tasks per reduce task.
_TALLIES_PER_TASK = 16

# Each block fills a full set of histograms, so blocks must be large to amortise that cost.
_ROWS_PER_BLOCK = 50_000
_STORED_BIN_TYPE = np.min_scalar_type(trees.BINS - 1)

# Levels share a joint histogram as long as their node combinations do not exceed this limit.
_MOST_NODE_COMBINATIONS = 64

# Blocks stream to Python one or two at a time, instead of being copied into one large batch.
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}

# Residuals are quantised into signed log-scale buckets, 32 per power of two, from 2**-32 to 2**32.
_STEPS_PER_OCTAVE = 32
_STEPS = 64 * _STEPS_PER_OCTAVE

_BLOCK = build_schema(group=STRING, bins=BinaryType(), residuals=BinaryType())
_TALLY = build_schema(group=STRING, node=INT, counts=BinaryType())
_CHOICE = build_schema(group=STRING, node=INT, feature=INT, cut=INT, value=DOUBLE)


class _TreeSubset(NamedTuple):
    """The subset of an ensemble's trees that is sent to the tasks in one pass."""

    finished: tuple[
        np.ndarray, ...
    ]  # features, cuts and leaves not yet applied to the residuals
    growing: dict[
        int, tuple[np.ndarray, ...]
    ]  # level -> features and cuts of the tree being grown


def fit(
    train: DataFrame,
    key: str,
    settings: BoostingParams = BoostingParams(),
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
) -> DataFrame:
    """Fit one model per value of the string column ``key``, as ``boosted.MODEL_SCHEMA`` rows.

    The key must have low cardinality, as all models are kept in memory. ``train`` is read
    repeatedly. A group's model depends only on its own rows, not on partitioning or other groups.
    """
    rows = train.select(col(key).alias("group"), *features, label)
    if ensembles := _init_ensembles(rows, settings, features, label):
        n_tasks = _tasks_per_pass(
            rows.count(), train.sparkSession.sparkContext.defaultParallelism
        )
        with configured(train.sparkSession, _SMALL_BATCHES):
            _boost(
                _pack_blocks(rows, ensembles, features, label, n_tasks),
                ensembles,
                settings,
                n_tasks,
            )
    schema = StructType([train.schema[key], *boosted.MODEL_SCHEMA])
    models = [
        {key: group, **ensemble.as_model()} for group, ensemble in ensembles.items()
    ]
    table = pa.Table.from_pylist(models, to_arrow_schema(schema))
    return train.sparkSession.createDataFrame(table, schema)


def predict(
    models: DataFrame, rows: DataFrame, key: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add a ``forecast`` column. The few models are sent to the executors to avoid a shuffle."""
    models_by_key = {
        model[key]: model for model in boosted.to_model_dicts(models.toArrow())
    }

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, batch in split_batches_by_key(batches, key):
            if group in models_by_key:
                forecast = boosted.predict_ensemble(
                    models_by_key[group], to_matrix(batch, features)
                )
                yield batch.append_column("forecast", pa.array(forecast))

    return rows.mapInArrow(
        score_partition, StructType([*rows.schema, *build_schema(forecast=DOUBLE)])
    )


def _to_record_batch(schema: StructType, *rows: tuple) -> pa.RecordBatch:
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.RecordBatch.from_pylist(records, to_arrow_schema(schema))


def _encode_block(
    group: str, bins: np.ndarray, residuals: np.ndarray
) -> pa.RecordBatch:
    return _to_record_batch(
        _BLOCK, (group, bins.astype(_STORED_BIN_TYPE).tobytes(), residuals.tobytes())
    )


def _init_ensembles(
    rows: DataFrame, settings: BoostingParams, features: Sequence[str], label: str
) -> dict[str, Ensemble]:
    """Initialise each group's ensemble with its label quantile and roughly equal-frequency bins."""
    unit_weight = lit(1).alias("weight")
    label_counts = rows.groupBy("group", col(label).alias("value")).agg(
        count("*").alias("weight")
    )
    rank = ceil(col("total") * settings.level_pct / 100)
    base_scores = values_at_ranks(label_counts, ["group"], {"base": rank})

    values = posexplode(F.array(*(col(name).cast("double") for name in features)))
    feature_values = rows.select("group", values.alias("feature", "value"), unit_weight)
    edges = (
        band_totals(feature_values, ["group", "feature"])
        .groupBy(
            "group", "feature", floor(col("weight_below") * trees.BINS / col("total"))
        )
        .agg(F.min("least").alias("edge"))
        .groupBy("group", "feature")
        .agg(sort_array(collect_list("edge")).alias("edges"))
    )
    edges_by_group = {}
    for group, _, feature_edges in sorted(edges.collect()):
        edges_by_group.setdefault(group, []).append(np.array(feature_edges))
    return {
        row.group: Ensemble(row.base, edges_by_group[row.group], settings)
        for row in base_scores.collect()
    }


def _tasks_per_pass(n_rows: int, n_cores: int) -> int:
    """Return the task count: the fewest full waves that bound task size, or less for small data."""
    n_waves = math.ceil(n_rows / (n_cores * _MOST_ROWS_PER_TASK))
    return min(n_waves * n_cores, math.ceil(n_rows / _FEWEST_ROWS_PER_TASK))


def _iter_group_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Table]]:
    """Buffer rows by group across batches, yielding each full block and finally the remainders."""
    buffers = {}
    for group, batch in split_batches_by_key(batches, "group"):
        buffers.setdefault(group, []).append(batch)
        if sum(map(len, buffers[group])) >= _ROWS_PER_BLOCK:
            yield group, pa.Table.from_batches(buffers.pop(group))
    for group, remaining in buffers.items():
        yield group, pa.Table.from_batches(remaining)


def _pack_blocks(
    rows: DataFrame,
    ensembles: dict[str, Ensemble],
    features: Sequence[str],
    label: str,
    n_tasks: int,
) -> DataFrame:
    """Pack rows into binary blocks of bins and residuals, which Python reads without conversion."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, block in _iter_group_blocks(batches):
            bins = trees.to_bins(to_matrix(block, features), ensembles[group].edges)
            residuals = np.asarray(block[label], dtype=float) - ensembles[group].base
            yield _encode_block(group, bins, residuals)

    # Salted range partitioning avoids skew and gives most tasks one group, reducing shuffle size.
    salt = xxhash64(*rows.columns, spark_partition_id())
    balanced = rows.withColumn("scatter", salt).repartitionByRange(
        n_tasks, "group", "scatter"
    )
    return balanced.mapInArrow(pack_partition, _BLOCK)


def passes(settings: BoostingParams) -> list[dict[int, int]]:
    """Return a ``{level: tree index}`` schedule for each pass. The last level holds the leaves."""
    n_levels = settings.max_depth + 1
    max_concurrent_trees = max(math.floor(MAX_RATE_IN_FLIGHT / settings.rate), 1)
    stride = math.ceil(n_levels / max_concurrent_trees)
    schedule = [{} for _ in range((settings.n_trees - 1) * stride + n_levels)]
    for tree in range(settings.n_trees):
        for level in range(n_levels):
            schedule[tree * stride + level][level] = tree
    return schedule


def _boost(
    blocks: DataFrame,
    ensembles: dict[str, Ensemble],
    settings: BoostingParams,
    n_tasks: int,
) -> None:
    blocks = materialize(blocks).persist(StorageLevel.MEMORY_AND_DISK)
    unapplied = range(0)
    try:
        for tree_by_level in passes(settings):
            if len(unapplied) == _TREES_PER_CHECKPOINT:
                updated = materialize(
                    _update_residuals(
                        blocks, _select_trees_for_pass(ensembles, unapplied, {})
                    )
                )
                blocks.unpersist()
                blocks = updated.persist(StorageLevel.MEMORY_AND_DISK)
                unapplied = range(unapplied.stop, unapplied.stop)
            histograms = _compute_histograms(
                blocks,
                _select_trees_for_pass(ensembles, unapplied, tree_by_level),
                settings.max_depth,
            )
            for node_update in _choose(histograms, settings, n_tasks).collect():
                _update_ensemble(
                    ensembles[node_update.group], tree_by_level, node_update
                )
            if settings.max_depth in tree_by_level:
                unapplied = range(
                    unapplied.start, tree_by_level[settings.max_depth] + 1
                )
    finally:
        blocks.unpersist()


def _update_ensemble(
    ensemble: Ensemble, tree_by_level: dict[int, int], node_update: Row
) -> None:
    tree = tree_by_level[(node_update.node + 1).bit_length() - 1]
    leaf = node_update.node - ensemble.cut.shape[1]
    if leaf >= 0:
        ensemble.leaves[tree, leaf] = ensemble.settings.rate * node_update.value
    else:
        ensemble.feature[tree, node_update.node] = node_update.feature
        ensemble.cut[tree, node_update.node] = node_update.cut
        ensemble.gain[tree, node_update.node] = node_update.value


def _select_trees_for_pass(
    ensembles: dict[str, Ensemble], unapplied: range, tree_by_level: dict[int, int]
) -> dict[str, _TreeSubset]:
    return {
        group: _TreeSubset(
            tuple(
                array[unapplied]
                for array in (ensemble.feature, ensemble.cut, ensemble.leaves)
            ),
            {
                level: (ensemble.feature[tree], ensemble.cut[tree])
                for level, tree in tree_by_level.items()
            },
        )
        for group, ensemble in ensembles.items()
    }


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch], trees_by_group: dict[str, _TreeSubset]
) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Yield each block's group, bins and residuals, applying trees built since its checkpoint."""
    for batch in batches:
        for block in batch.to_pylist():
            residuals = np.frombuffer(block["residuals"])
            bins = np.frombuffer(block["bins"], _STORED_BIN_TYPE).reshape(
                -1, len(residuals)
            )
            predictions = np.zeros(len(residuals))
            for feature, cut, leaves in zip(*trees_by_group[block["group"]].finished):
                predictions += leaves.take(
                    _traverse_tree(bins, feature, cut, len(cut).bit_length())
                )
            yield block["group"], bins, residuals - predictions


def _traverse_tree(
    bins: np.ndarray, feature: np.ndarray, cut: np.ndarray, level: int
) -> np.ndarray:
    """Traverse one tree like ``trees.traverse_trees``, but node by node to avoid copying bins."""
    node_indices = np.zeros(bins.shape[1], np.min_scalar_type(2**level))
    for level_start in (2**depth - 1 for depth in range(level)):
        goes_right = np.zeros(len(node_indices), bool)
        for i, threshold in enumerate(cut[level_start : 2 * level_start + 1].tolist()):
            if threshold < trees.BINS:
                goes_right |= (node_indices == i) & (
                    bins[feature[level_start + i]] >= threshold
                )
        node_indices += node_indices + goes_right
    return node_indices


def _update_residuals(
    blocks: DataFrame, trees_by_group: dict[str, _TreeSubset]
) -> DataFrame:
    def update_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, bins, residuals in _unpack_blocks(batches, trees_by_group):
            yield _encode_block(group, bins, residuals)

    return blocks.mapInArrow(update_partition, _BLOCK)


def _compute_histograms(
    blocks: DataFrame, trees_by_group: dict[str, _TreeSubset], max_depth: int
) -> DataFrame:
    """Compute compressed per-partition histograms for the nodes being grown in this pass."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        histograms = {}
        for group, bins, residuals in _unpack_blocks(batches, trees_by_group):
            if group not in histograms:
                histograms[group] = _init_histograms(
                    trees_by_group[group].growing, max_depth, len(bins)
                )
            growing = trees_by_group[group].growing.items()
            nodes = {
                level: _traverse_tree(bins, *tree, level) for level, tree in growing
            }
            for hist in histograms[group]:
                hist.add(nodes, bins, residuals)
        for group, group_histograms in histograms.items():
            for level, counts in chain.from_iterable(
                hist.by_level() for hist in group_histograms
            ):
                non_empty = (
                    (node, c)
                    for node, c in enumerate(counts, start=2**level - 1)
                    if c.any()
                )
                yield _to_record_batch(
                    _TALLY,
                    *((group, node, zlib.compress(c, 1)) for node, c in non_empty),
                )

    return blocks.mapInArrow(aggregate_partition, _TALLY)


class _LeafHistogram:
    """Histogram of quantised residuals for each leaf."""

    def __init__(self, level: int):
        self.level = level
        self.counts = np.zeros(2**level * 2 * _STEPS, np.intp)

    def add(
        self, nodes: dict[int, np.ndarray], bins: np.ndarray, residuals: np.ndarray
    ) -> None:
        offsets = nodes[self.level].astype(np.intp) * (2 * _STEPS)
        np.add.at(self.counts, offsets + _quantize_residuals(residuals), 1)

    def by_level(self) -> Iterator[tuple[int, np.ndarray]]:
        yield self.level, self.counts.reshape(2**self.level, -1)


class _SplitHistogram:
    """Histogram of total and under-predicted rows for each internal node, by feature and bin.

    Several levels cost no more than one: a row is counted once per feature, under the joint index
    of its nodes, and a level's histogram is obtained by summing over the other levels' nodes.
    """

    def __init__(self, levels: Sequence[int], n_features: int):
        self.levels = levels
        self.counts = np.zeros((n_features, 2 * 2 ** sum(levels) * trees.BINS), np.intp)

    def add(
        self, nodes: dict[int, np.ndarray], bins: np.ndarray, residuals: np.ndarray
    ) -> None:
        joint_index = (residuals > 0).astype(np.min_scalar_type(self.counts.shape[1]))
        for level in self.levels:
            joint_index = joint_index * 2**level + nodes[level]
        offsets = joint_index * trees.BINS
        for counts, feature_bins in zip(self.counts, bins):
            counts += np.bincount(offsets + feature_bins, minlength=len(counts))

    def by_level(self) -> Iterator[tuple[int, np.ndarray]]:
        for i, level in enumerate(self.levels):
            shape = (
                len(self.counts),
                2,
                2 ** sum(self.levels[:i]),
                2**level,
                -1,
                trees.BINS,
            )
            level_counts = (
                self.counts.reshape(shape).sum(axis=(2, 4)).transpose(1, 2, 0, 3)
            )
            covered, underpredicted = level_counts.reshape(2, 2**level, -1)
            yield level, np.hstack([covered + underpredicted, underpredicted])


def _init_histograms(
    levels: Collection[int], max_depth: int, n_features: int
) -> list[_SplitHistogram | _LeafHistogram]:
    """Create empty histograms that together cover the given levels."""
    level_groups = []
    for level in sorted(set(levels) - {max_depth}):
        if (
            not level_groups
            or 2 ** (sum(level_groups[-1]) + level) > _MOST_NODE_COMBINATIONS
        ):
            level_groups.append([])
        level_groups[-1].append(level)
    leaf_histograms = [_LeafHistogram(max_depth)] if max_depth in levels else []
    return [
        *(_SplitHistogram(level_group, n_features) for level_group in level_groups),
        *leaf_histograms,
    ]


def _quantize_residuals(residuals: np.ndarray) -> np.ndarray:
    log2_abs = np.log2(np.maximum(np.abs(residuals), np.finfo(float).tiny))
    magnitude = np.clip(
        np.floor(log2_abs * _STEPS_PER_OCTAVE) + _STEPS // 2, 0, _STEPS - 1
    )
    return (_STEPS + np.sign(residuals) * magnitude).astype(np.intp)


def _dequantize_residual(bucket: int) -> float:
    """Return the bucket boundary closest to zero, so that a leaf value never overshoots."""
    magnitude = abs(bucket - _STEPS)
    return np.sign(bucket - _STEPS) * 2.0 ** (
        (magnitude - _STEPS // 2) / _STEPS_PER_OCTAVE
    )


def _choose(tallies: DataFrame, settings: BoostingParams, n_tallies: int) -> DataFrame:
    """Return the best split (gain as ``value``) or the leaf quantile for each group and node."""

    def evaluate_node(node: int, counts: np.ndarray) -> tuple[int, int, float]:
        if node >= 2**settings.max_depth - 1:
            cumulative = counts.cumsum() * 100
            return (
                0,
                0,
                _dequantize_residual(
                    cumulative.searchsorted(counts.sum() * settings.level_pct)
                ),
            )
        row_counts, underpredicted = counts.reshape(2, -1)
        cells = np.flatnonzero(underpredicted)
        count_rows_before = trees.make_cumulative_counter(row_counts)
        shape = (1, len(underpredicted) // trees.BINS)
        quantile = settings.level_pct / 100
        best = trees.find_best_splits(
            cells, underpredicted[cells], count_rows_before, shape, quantile
        )
        return tuple(column[0] for column in best)

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for group, node, compressed in zip(*batch.to_pydict().values()):
                counts = np.frombuffer(zlib.decompress(compressed), np.intp)
                totals[group, node] = totals.get((group, node), 0) + counts
        yield _to_record_batch(
            _CHOICE, *((*key, *evaluate_node(key[1], c)) for key, c in totals.items())
        )

    # The session's shuffle partition count is sized for the input, far too high for histograms.
    n_tasks = math.ceil(n_tallies / _TALLIES_PER_TASK)
    return tallies.repartition(n_tasks, "group", "node").mapInArrow(
        reduce_partition, _CHOICE
    )

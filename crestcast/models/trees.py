"""NumPy routines for regression trees with pinball loss, shared by both gradient boosting trainers.

Trees are complete and stored in heap order: node ``i`` has children ``2i + 1`` and ``2i + 2``, and
a row goes right if its feature value is at least the node's threshold. During training, features
are bin indices and thresholds are *cuts* between bins. A histogram *cell* is a flattened
(node, feature, bin) index in row-major order. A row is *underpredicted* if its forecast is below
its label.
"""

from collections.abc import Callable, Sequence

import numpy as np

BINS = 256
BIN_TYPE = np.int16
L2_PENALTY = 1.0

# Sentinel (feature, cut, gain). The cut is past the last bin, so every row goes left.
NO_SPLIT = (0, BIN_TYPE(BINS), 0.0)

_MIN_SPLIT_GAIN = 1e-6
_EDGE_MARGIN = 1e-10
_ROW_TREES_IN_CACHE = 20_000


def to_bin_edges(bin_minimums: np.ndarray) -> np.ndarray:
    """Return one feature's lower bin edges, set slightly below each bin's minimum value.

    Features such as time of day have recurring values that are not always bit-identical across
    machines. An edge exactly on such a value would let rounding error decide a row's branch.
    """
    return bin_minimums - np.abs(bin_minimums).max() * _EDGE_MARGIN


def to_bins(x: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Return the bin index per feature and row of ``x``, using edges from ``to_bin_edges``."""
    bins = [
        lower_edges[1:].searchsorted(column, "right")
        for lower_edges, column in zip(edges, x.T)
    ]
    return np.array(bins, BIN_TYPE)


def to_cells(bins: np.ndarray, node: np.ndarray) -> np.ndarray:
    """Return the histogram cell index per feature and row, given each row's current node."""
    cells = bins + node * (len(bins) * BINS)
    cells += np.arange(len(bins))[:, None] * BINS
    return cells


def to_thresholds(
    feature: np.ndarray, cut: np.ndarray, edges: Sequence[np.ndarray]
) -> np.ndarray:
    """Convert bin cuts to thresholds on the raw feature values."""
    lookup = np.full((len(edges), BINS + 1), np.inf)
    for row, lower_edges in zip(lookup, edges):
        row[: len(lower_edges)] = lower_edges
    return lookup[feature, cut]


def make_cumulative_counter(
    cell_counts: np.ndarray,
) -> Callable[[np.ndarray], np.ndarray]:
    """Build the ``count_rows_before`` callback for ``find_best_splits`` from per-cell counts."""
    prefix_sums = np.zeros(len(cell_counts) + 1, np.intp)
    cell_counts.cumsum(out=prefix_sums[1:])
    return prefix_sums.take


def find_best_splits(
    underpredicted_cells: np.ndarray,
    underpredicted_counts: np.ndarray,
    count_rows_before: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
    quantile: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the best feature, cut and gain for each node, given ``shape`` as (nodes, features).

    Uses the gain from Chen and Guestrin (2016) with a unit Hessian. The pinball gradient takes one
    of two values, depending on whether a row is underpredicted, so row counts are sufficient. The
    gain is convex, so the best cut is adjacent to one of the few ``underpredicted_cells``.
    ``underpredicted_counts`` holds the number of underpredicted rows in each of those cells.
    ``count_rows_before`` returns the total number of rows in all cells before a given cell.
    """
    n_nodes, n_features = shape
    under_cumsum = np.append(0, underpredicted_counts.cumsum())
    starts = np.arange(n_nodes * n_features + 1) * BINS
    row_offsets = count_rows_before(starts)
    under_offsets = under_cumsum[underpredicted_cells.searchsorted(starts)]

    def score(n_rows: np.ndarray, n_under: np.ndarray) -> np.ndarray:
        return np.square(n_under - (1 - quantile) * n_rows) / (n_rows + L2_PENALTY)

    # Each (node, feature) pair has one histogram. Evaluate the cuts before and after each cell.
    hist_idx = underpredicted_cells // BINS
    cum_rows = np.stack(
        [
            count_rows_before(underpredicted_cells),
            count_rows_before(underpredicted_cells + 1),
        ]
    )
    cum_under = np.stack([under_cumsum[:-1], under_cumsum[1:]])
    gains = score(cum_rows - row_offsets[hist_idx], cum_under - under_offsets[hist_idx])
    gains += score(
        row_offsets[hist_idx + 1] - cum_rows, under_offsets[hist_idx + 1] - cum_under
    )
    gain = (
        gains.max(axis=0)
        - score(np.diff(row_offsets), np.diff(under_offsets))[hist_idx]
    )

    # Assign in reverse order so that ties resolve to the first cut.
    node = hist_idx // n_features
    feature, cut, best_gain = (np.full(n_nodes, default) for default in NO_SPLIT)
    np.maximum.at(best_gain, node, np.where(gain > _MIN_SPLIT_GAIN, gain, 0))
    best_idx = np.flatnonzero((gain == best_gain[node]) & (gain > _MIN_SPLIT_GAIN))[
        ::-1
    ]
    feature[node[best_idx]] = hist_idx[best_idx] % n_features
    cut[node[best_idx]] = underpredicted_cells[best_idx] % BINS + (
        gains[1, best_idx] > gains[0, best_idx]
    )
    return feature, cut, best_gain


def traverse_trees(
    columns: np.ndarray, feature: np.ndarray, threshold: np.ndarray, level: int
) -> np.ndarray:
    """Return the left-to-right index of the node reached at ``level``, for each tree and row.

    Every split condition is evaluated on all rows, which vectorises far better than per-row lookup.
    """
    position = np.zeros(
        (len(feature), 1, columns.shape[1]), np.min_scalar_type(2**level)
    )
    for width in (2**depth for depth in range(level)):
        nodes = slice(width - 1, 2 * width - 1)
        goes_right = columns[feature[:, nodes]] >= threshold[:, nodes, None]
        goes_right &= position == np.arange(width, dtype=position.dtype)[:, None]
        position += position + goes_right.any(axis=1, keepdims=True)
    return position[:, 0].astype(np.intp)


def sum_leaf_values(
    columns: np.ndarray, feature: np.ndarray, threshold: np.ndarray, leaves: np.ndarray
) -> np.ndarray:
    """Sum each row's leaf values, accumulating in tree order."""
    depth = leaves.shape[1].bit_length() - 1
    total = np.zeros(columns.shape[1])
    batch_size = max(_ROW_TREES_IN_CACHE // len(total), 1)
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(leaves), batch_size)
    ):
        for values, leaf in zip(
            leaves[batch],
            traverse_trees(columns, feature[batch], threshold[batch], depth),
        ):
            total += values.take(leaf)
    return total

"""An LSH forest (Bawa, Condie and Ganesan, 2005) with prefix tries stored as sorted tables.

A MinHash signature is split into one label per tree. Sorting a tree's labels linearizes its trie:
leaves with a common prefix are contiguous, and a leaf's longest match is with an adjacent row. Sets
with similarity s share a prefix of d symbols with probability s^d, so a shorter prefix increases
recall at the cost of more false positives.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    posexplode,
    substring,
    xxhash64,
)

from crestcast.runtime import get_parallelism

_SYMBOL_BYTES = 2

# Pseudocount of pairs at the threshold, which keeps recall estimates conservative on small samples.
_ASSUMED_HARD_LINKS = 3


@dataclass(frozen=True)
class LSHForest:
    """LSH forest parameters. Input DataFrames must have one ``signature`` per ``node``."""

    n_trees: int = 24
    height: int = 8

    @property
    def n_hashes(self) -> int:
        """The number of hash symbols in a signature."""
        return self.n_trees * self.height

    def recall(self, similarity: float, depth: int) -> float:
        """Return the probability that sets of this similarity collide at ``depth`` in any tree."""
        return 1 - (1 - similarity**depth) ** self.n_trees

    def depth_for(
        self, pair_counts: Mapping[float, float], target_recall: float
    ) -> int:
        """Return the largest prefix depth whose expected recall meets ``target_recall``.

        ``pair_counts`` maps each similarity to its number of pairs.
        """
        for depth in range(self.height, 0, -1):
            n_recalled = sum(
                n * self.recall(similarity, depth)
                for similarity, n in pair_counts.items()
            )
            if n_recalled >= target_recall * sum(pair_counts.values()):
                return depth
        raise ValueError(
            f"{self.n_trees} trees cannot reach a recall of {target_recall}"
        )

    def adapted_depth(
        self, sets: DataFrame, threshold: float, target_recall: float
    ) -> int:
        """Estimate the largest prefix depth that meets ``target_recall`` on this corpus.

        Adjacent leaves in the first trie serve as a sample of the similar pairs, with similarity
        estimated from their signatures. Each is weighted by its inverse sampling probability. Nearly
        identical duplicates therefore give a long prefix, and ones near the threshold a short one.
        """
        safe_depth = self.depth_for({threshold: 1}, target_recall)
        error_margin = 2 * (threshold * (1 - threshold) / self.n_hashes) ** 0.5

        def count_matching_symbols(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                matches = _symbols_match_next(batch["signature"])
                yield pa.record_batch(
                    {"n_equal": matches[matches[:, :safe_depth].all(1)].sum(1)}
                )

        trie = _range_sort(sets.select("signature"), "signature")
        histogram = (
            trie.mapInArrow(count_matching_symbols, "n_equal long")
            .groupBy("n_equal")
            .count()
            .collect()
        )
        pair_counts = {threshold: _ASSUMED_HARD_LINKS / threshold**safe_depth}
        for n_equal, count in sorted(histogram):
            if n_equal / self.n_hashes >= threshold - error_margin:
                similarity = max(n_equal / self.n_hashes - error_margin, threshold)
                pair_counts[similarity] = (
                    pair_counts.get(similarity, 0) + count / similarity**safe_depth
                )
        return self.depth_for(pair_counts, target_recall)

    def branches(self, sets: DataFrame, depth: int) -> DataFrame:
        """Return a row for each ``node`` and each ``branch`` it may share with another node.

        A branch is a prefix of length ``depth`` in one tree. The tries are evenly range-partitioned,
        so a skewed branch is spread across tasks. A leaf at a batch boundary cannot be compared with
        both neighbours, so it is kept even though it may be a singleton.
        """
        label_bytes = _SYMBOL_BYTES * self.height
        roots = array(
            *(lit(i.to_bytes(_SYMBOL_BYTES, "big")) for i in range(self.n_trees))
        )
        trees = sets.select(
            "node", "signature", posexplode(roots).alias("tree", "root")
        )
        label = substring("signature", col("tree") * label_bytes + 1, label_bytes)
        leaves = trees.select(concat("root", label).alias("path"), "node")

        def drop_singletons(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                lcp = _symbols_match_next(batch["path"]).cumprod(axis=1).sum(axis=1) - 1
                max_lcp = np.maximum(np.r_[self.height, lcp], np.r_[lcp, self.height])
                yield batch.filter(max_lcp >= depth)

        candidates = _range_sort(leaves, "path", "node").mapInArrow(
            drop_singletons, leaves.schema
        )
        prefix = substring("path", 1, _SYMBOL_BYTES * (1 + depth))
        return candidates.select("node", xxhash64(prefix).alias("branch"))


def _range_sort(df: DataFrame, *order: str) -> DataFrame:
    partitioned_df = df.repartitionByRange(get_parallelism(df.sparkSession), *order)
    return partitioned_df.sortWithinPartitions(order[0])


def _symbols_match_next(strings: pa.Array) -> np.ndarray:
    """Return a per-symbol equality mask for each pair of adjacent strings."""
    symbols = np.frombuffer(b"".join(strings.to_numpy(False)), "<u2").reshape(
        len(strings), -1
    )
    return symbols[:-1] == symbols[1:]

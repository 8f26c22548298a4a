"""Range partitioning into contiguous, balanced slices using precomputed bounds.

Spark's built-in range partitioning computes its input twice, once to sample it, and windows cannot
detect that each slice is already in its own partition. Here the bounds come from a cheap sample,
and ``slice_no`` is an ordinary expression that can be used as a window or grouping key.

The sample only affects how balanced the slices are. For any bounds, ``slice_no`` is non-decreasing
in sort order, so results do not depend on the sample. An ``order`` is a list of column names,
sorted ascending with nulls last.
"""

import math
from collections.abc import Sequence
from itertools import takewhile

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    from_json,
    get,
    lit,
    rand,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from crestcast.runtime import materialize_with_metrics, get_parallelism

SLICE = "slice_no"

_DRAWS_PER_SLICE = 256
_MOST_DRAWS = 1_000_000

# Multiples of the golden ratio modulo 1 form an evenly spread (low-discrepancy) sequence.
_GOLDEN_RATIO = (1 + math.sqrt(5)) / 2


def ascending(order: Sequence[str]) -> list[Column]:
    """Convert column names to ascending, nulls-last sort expressions."""
    return [asc_nulls_last(name) for name in order]


def sample_fraction(spark: SparkSession, n_rows: float) -> float:
    """Return the fraction of ``n_rows`` rows to sample for a ``RangePartitioner``."""
    return min(_target_sample_size(spark) / max(n_rows, 1), 1.0)


def _target_sample_size(spark: SparkSession) -> int:
    return min(get_parallelism(spark) * _DRAWS_PER_SLICE, _MOST_DRAWS)


class RangePartitioner:
    """Partition rows into one slice per task, bounded by the quantiles of a uniform ``sample``.

    The sample needs only a prefix of the ``order`` columns. Bounds follow the data distribution, so
    even a heavily skewed half-hour or second can be split. If the sample has all the columns, exact
    duplicates are also split, using their partition ID as a tie-breaker.

    A single job collects a bounded number of sample rows into ``drawn``, along with the ``kept``
    columns. Rows with a null in the first sort column are ignored when choosing bounds.
    """

    def __init__(self, sample: DataFrame, order: Sequence[str], *kept: Column):
        self.n_slices = get_parallelism(sample.sparkSession)
        self._columns = list(takewhile(set(sample.columns).__contains__, order))
        self._parts_copies = len(self._columns) == len(order)
        subsample = sample.orderBy(rand(1)).limit(
            _target_sample_size(sample.sparkSession)
        )
        subsample = subsample.select(self._key("rand(2)"), *kept).orderBy("sort_key")
        self._bounds_type = ArrayType(subsample.schema["sort_key"].dataType)
        key_json = when(~col("sort_key.null_0"), to_json("sort_key"))
        self.drawn = subsample.withColumn("sort_key", key_json.cast("binary")).toArrow()
        keys = self.drawn["sort_key"].drop_null()
        ranks = (
            np.arange(1, self.n_slices if len(keys) else 1) * len(keys) // self.n_slices
        )
        self._bounds = [
            key.decode(errors="replace") for key in keys.take(ranks).to_pylist()
        ]

    def number(self, rows: DataFrame) -> DataFrame:
        """Add ``slice_no`` by binary search over the bounds, using one constant array per level."""
        numbered = rows.select(
            "*", self._key(f"spark_partition_id() * {_GOLDEN_RATIO}D % 1")
        )
        node = lit(0)
        for level in reversed(range(max(len(self._bounds).bit_length(), 1))):
            bounds = ",".join(self._bounds[2**level - 1 :: 2 ** (level + 1)])
            bound = get(from_json(lit(f"[{bounds}]"), self._bounds_type), node)
            is_right_child = when(col("sort_key") >= bound, 1).otherwise(0)
            numbered = numbered.withColumn(SLICE, 2 * node + is_right_child)
            node = col(SLICE)
        return numbered.drop("sort_key")

    def _key(self, tie_breaker: str) -> Column:
        """Build a struct sort key. Null flags override the default nulls-first struct ordering."""
        fields = [
            f"`{name}` IS NULL AS null_{index}, `{name}` AS value_{index}"
            for index, name in enumerate(self._columns)
        ]
        fields += [f"{tie_breaker} AS tie"] * self._parts_copies
        return expr(f"struct({', '.join(fields)}) AS sort_key")


def stored_in_slices(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Materialize ``rows`` once and add ``slice_no`` using bounds sampled from the result."""
    materialized, metrics = materialize_with_metrics(rows, n_rows=count("*"))
    sample = materialized.sample(
        sample_fraction(rows.sparkSession, metrics["n_rows"]), seed=0
    )
    return RangePartitioner(sample, order).number(materialized)

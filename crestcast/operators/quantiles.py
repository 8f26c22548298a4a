"""Exact quantiles of groups that are too large for one task.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module first
builds a histogram of narrow bands, then sorts only the few bands that contain a target rank.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, desc, floor, lit, log2, when

from crestcast.operators.running import preceding_rows_window
from crestcast.runtime import broadcast_if_small

BANDS_PER_OCTAVE = 256
_MIN_EXPONENT = -1075


def value_band(value: Column) -> Column:
    """Map ``value`` to a monotonically non-decreasing band index, with bands about 0.3% wide.

    A logarithmic scale does not require knowing the value range, and covers all doubles with only
    about a million bands.
    """
    magnitude = floor((log2(F.abs(value)) - _MIN_EXPONENT) * BANDS_PER_OCTAVE)
    return when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)


def band_totals(weighted_values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``least``, ``weight`` and ``weight_below`` per key and band, plus the key's ``total``.

    ``weighted_values`` must have ``value`` and ``weight`` columns.
    """
    bands = weighted_values.groupBy(*keys, value_band(col("value")).alias("band")).agg(
        F.min("value").alias("least"), F.sum("weight").alias("weight")
    )
    preceding_window = preceding_rows_window(keys, ["band"])
    full_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return bands.withColumns(
        {
            "weight_below": coalesce(F.sum("weight").over(preceding_window), lit(0)),
            "total": F.sum("weight").over(full_window),
        }
    )


def values_at_ranks(
    weighted_values: DataFrame, keys: Sequence[str], ranks: Mapping[str, Column]
) -> DataFrame:
    """Return each key's ``total`` and the smallest value whose cumulative weight reaches each rank.

    ``weighted_values`` must have one row per key and ``value``, a positive ``weight`` and no nulls.
    It is read twice. Each rank is an expression over ``total``, the key's total weight.
    """
    weight_below = col("weight_below")
    weight = col("weight")
    contains_rank = [
        (weight_below < rank) & (rank <= weight_below + weight)
        for rank in ranks.values()
    ]
    target_bands = broadcast_if_small(
        band_totals(weighted_values, keys)
        .filter(reduce(operator.or_, contains_rank))
        .select(*keys, "band", "total", (weight_below + weight).alias("band_top"))
    )
    candidates = weighted_values.withColumn("band", value_band(col("value"))).join(
        target_bands, [*keys, "band"]
    )
    # Subtract from ``band_top`` so the band's largest value has no cumulative rounding error.
    weight_above = F.sum("weight").over(
        preceding_rows_window([*keys, "band"], [desc("value")])
    )
    ranked = candidates.withColumn(
        "reached", col("band_top") - coalesce(weight_above, lit(0))
    )
    return ranked.groupBy(*keys, "total").agg(
        *(
            F.min(when(col("reached") >= rank, col("value"))).alias(name)
            for name, rank in ranks.items()
        )
    )


def interpolated_quantiles(
    value_counts: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute the named quantiles per key, interpolating linearly between adjacent values.

    ``value_counts`` has the input format of ``values_at_ranks``, with row counts as weights.
    """
    ranks, quantiles = {}, []
    for name, probability in probabilities.items():
        position = (col("total") - 1) * probability
        ranks[f"{name}_low"] = floor(position) + 1
        ranks[f"{name}_high"] = ceil(position) + 1
        low = col(f"{name}_low")
        high = col(f"{name}_high")
        quantiles.append(
            (low + (high - low) * (position - floor(position))).alias(name)
        )
    return values_at_ranks(value_counts, keys, ranks).select(*keys, *quantiles)

"""Running sums over keys that are too large for one task.

A window partitioned by pool would send an entire trace through a few tasks. Instead, rows are
range-partitioned into slices (see ``slicing``), summed with a window within each slice, and offset
by the totals of the preceding slices. The rows are shuffled once and never leave the JVM.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from crestcast.operators.slicing import SLICE, ascending, stored_in_slices
from crestcast.runtime import broadcast_if_small, materialize, get_parallelism


def cumulative_window(
    keys: Sequence[Column | str], order: Sequence[Column | str]
) -> WindowSpec:
    """Return a window over a key's rows up to and including the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def preceding_rows_window(
    keys: Sequence[Column | str], order: Sequence[Column | str]
) -> WindowSpec:
    """Return a window over a key's rows before the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def running_sums_within_slices(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    exprs: Mapping[str, Column],
) -> DataFrame:
    """Add the running sum of each expression per key and slice.

    Each slice gets its own task, which hash partitioning cannot guarantee. Later aggregations by
    ``slice_no`` need no further shuffle. Null values count as zero.
    """
    window = cumulative_window([*keys, SLICE], ascending(order))
    partitioned = sliced_df.repartitionById(
        get_parallelism(sliced_df.sparkSession), SLICE
    )
    return partitioned.withColumns(
        {name: _null_safe_sum(expr).over(window) for name, expr in exprs.items()}
    )


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    exprs: Mapping[str, Column],
) -> DataFrame:
    """Add a per-key running sum column for each named expression in ``exprs``.

    ``df`` is computed and materialized once: after the shuffle if it has a ``slice_no``, otherwise
    before the shuffle so it can be sampled. Null values count as zero. Keys must not be null.
    """
    if SLICE in df.columns:
        materialized = local_sums = materialize(
            running_sums_within_slices(df, keys, order, exprs)
        )
    else:
        materialized = stored_in_slices(df, order)
        local_sums = running_sums_within_slices(materialized, keys, order, exprs)
    slice_keys = [SLICE, *keys]
    totals = materialized.groupBy(*slice_keys).agg(
        *(_null_safe_sum(e).alias(name) for name, e in exprs.items())
    )
    preceding_slices = preceding_rows_window(keys, [SLICE])
    preceding_totals = struct(
        *(F.sum(name).over(preceding_slices).alias(name) for name in exprs)
    )
    # Only keys that start in an earlier slice need an offset, so many small keys yield few offsets.
    offset = when(count("*").over(preceding_slices) > 0, preceding_totals).alias(
        "opening"
    )
    offsets = broadcast_if_small(
        totals.select(*slice_keys, offset).dropna(subset="opening")
    )
    global_sums = [
        (col(n) + coalesce(col("opening")[n], lit(0))).alias(n) for n in exprs
    ]
    return local_sums.join(offsets, slice_keys, "left").select(
        *df.columns, *global_sums
    )


def _null_safe_sum(expr: Column) -> Column:
    return F.sum(coalesce(expr, lit(0)))

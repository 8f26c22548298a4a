"""Regular time series: at most one row per series and half-hour ``bucket_start``.

A series has at most 17,520 rows per year regardless of input volume. Unlike raw rows, it is
therefore safe to use as a window partition or as the group for a model fit.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lag,
    last,
    lead,
    lit,
    row_number,
    sequence,
    stddev_pop,
    unix_seconds,
    when,
)

from crestcast.functions.clock import BUCKET_SECONDS, DAY_SECONDS, shift_time
from crestcast.operators.relations import with_summary

TRAIN_PCT = 80


def time_ordered_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over each series, oldest bucket first."""
    return Window.partitionBy(*keys).orderBy("bucket_start")


def forward_fill(
    series: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Forward-fill nulls within each series, using zero when there is no earlier value."""
    window = time_ordered_window(keys).rowsBetween(Window.unboundedPreceding, 0)
    return series.withColumns(
        {
            name: coalesce(last(name, ignorenulls=True).over(window), lit(0.0))
            for name in columns
        }
    )


def missing_buckets_after(keys: Sequence[str]) -> Column:
    """Count the missing buckets between a row and the next row in its series."""
    next_bucket = lead("bucket_start").over(time_ordered_window(keys))
    seconds = unix_seconds(next_bucket) - unix_seconds("bucket_start")
    return greatest(floor(seconds / BUCKET_SECONDS) - 1, lit(0))


def fill_gaps(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fill missing buckets in each series by repeating the preceding row.

    ``was_reported`` is false for filled rows. Each series keeps its own first and last bucket.
    """
    return (
        series.withColumn("gap", missing_buckets_after(keys))
        .withColumn("offset", explode(sequence(lit(0), "gap")))
        .withColumn(
            "bucket_start", shift_time("bucket_start", col("offset") * BUCKET_SECONDS)
        )
        .select(*series.columns, (col("offset") == 0).alias("was_reported"))
    )


def first_difference(column: str, keys: Sequence[str]) -> Column:
    """Return the change from the previous row in the series, or zero for the first row."""
    return coalesce(col(column) - lag(column).over(time_ordered_window(keys)), lit(0.0))


def with_position(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each row's 1-based ``position`` in its series and the series length, ``n_rows``."""
    window = time_ordered_window(keys)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return series.withColumns(
        {"position": row_number().over(window), "n_rows": count("*").over(full_window)}
    )


def time_split(
    series: DataFrame, keys: Sequence[str], train_pct: int = TRAIN_PCT
) -> DataFrame:
    """Split each series chronologically: ``is_test`` is true after the first ``n_train`` rows."""
    return (
        with_position(series, keys)
        .withColumn("n_train", floor(col("n_rows") * train_pct / 100))
        .withColumn("is_test", col("position") > col("n_train"))
    )


def standardize(
    split_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a ``z_`` score per column using the training mean and population standard deviation.

    Columns that are constant in training are only centred. Scores are null without training rows.
    """
    full_window = time_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    z_scores = {}
    for name in columns:
        train_value = when(~col("is_test"), col(name))
        min_value, max_value, mean, stddev = (
            agg_func(train_value).over(full_window)
            for agg_func in (F.min, F.max, avg, stddev_pop)
        )
        scale = when(min_value < max_value, stddev).otherwise(1.0)
        z_scores[f"z_{name}"] = (col(name) - mean) / scale
    return split_df.withColumns(z_scores)


def with_training_quantile(
    split_df: DataFrame,
    keys: Sequence[str],
    value: Column,
    level_pct: float,
    output_col: str,
) -> DataFrame:
    """Add the nearest-rank ``level_pct`` percentile of ``value`` in each series' training rows."""
    window = Window.partitionBy(*keys)
    rank = row_number().over(window.orderBy("is_test", value))
    quantile = when(rank == ceil(col("n_train") * level_pct / 100), value)
    return split_df.withColumn(output_col, quantile).withColumn(
        output_col, F.max(output_col).over(window)
    )


def series_head(series: DataFrame, keys: Sequence[str], n_buckets: int) -> DataFrame:
    """Return the earliest ``n_buckets`` rows of each series."""
    return _first_rows(series, time_ordered_window(keys), n_buckets)


def series_tail(series: DataFrame, keys: Sequence[str], n_buckets: int) -> DataFrame:
    """Return the latest ``n_buckets`` rows of each series."""
    return _first_rows(
        series, Window.partitionBy(*keys).orderBy(desc("bucket_start")), n_buckets
    )


def _first_rows(series: DataFrame, window: WindowSpec, limit: int) -> DataFrame:
    numbered = series.withColumn("row_no", row_number().over(window))
    return numbered.filter(col("row_no") <= limit).drop("row_no")


def time_bounds(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``first_bucket`` and ``last_bucket`` per key, or overall if ``keys`` is empty."""
    return df.groupBy(*keys).agg(
        F.min("bucket_start").alias("first_bucket"),
        F.max("bucket_start").alias("last_bucket"),
    )


def filter_first_days(
    df: DataFrame, bounds: DataFrame, keys: Sequence[str], days: int = 7
) -> DataFrame:
    """Keep rows at most ``days`` after their key's ``first_bucket`` from ``time_bounds``."""
    joined = with_summary(df, bounds.select(*keys, "first_bucket"), keys)
    is_in_range = col("bucket_start") <= shift_time("first_bucket", days * DAY_SECONDS)
    return joined.filter(is_in_range).select(*df.columns)

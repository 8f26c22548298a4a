"""Build labelled, steady-state feature rows for the forecasters from half-hourly measures.

The same code handles the traced cluster (series keyed by pool, empty ``cluster_keys``) and the
fleet (``cluster_id`` in both the series keys and the cluster keys).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lead, when

from crestcast.functions import clock
from crestcast.operators import series
from crestcast.operators.relations import with_summary
from crestcast.schemas import POOL_KEYS, SERIES_KEYS

MEASURES = ("util_mean", "util_max", "plan_mean", "queue_mean")

LABEL = "target_util_max_24h"
LOAD_FEATURES = (
    "util_mean",
    "util_max",
    "plan_mean",
    "queue_trend",
    "lag_util_max_24h",
)
CALENDAR_FEATURES = ("hour_sin", "hour_cos", "day_of_week")
FEATURES = (*LOAD_FEATURES, *CALENDAR_FEATURES)

# A trace starts empty and omits runs still in progress at its end, so both ends understate load.
WARMUP_SHARE = 0.075
WARMDOWN_DAYS = 3


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Return one row per series and bucket. Duplicates are combined map-side, before the shuffle."""
    return readings.groupBy(*SERIES_KEYS, "bucket_start").agg(
        *(F.max(m).alias(m) for m in MEASURES)
    )


def build_filled_grid(buckets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each series' missing buckets, forward-fill its measures, and add ``queue_trend``."""
    grid = series.fill_gaps(series.forward_fill(buckets, keys, MEASURES), keys)
    return grid.withColumn("queue_trend", series.first_difference("queue_mean", keys))


def pool_grid(stats: DataFrame) -> DataFrame:
    """Build the traced cluster's gap-free series from ``events.bucket_stats``."""
    n_events = when(col("was_reported"), col("n_events")).otherwise(0).alias("n_events")
    grid = build_filled_grid(stats, POOL_KEYS)
    return grid.select(*POOL_KEYS, "bucket_start", n_events, *MEASURES, "queue_trend")


def fleet_grid(readings: DataFrame) -> DataFrame:
    """Build the fleet's gap-free series from raw meter readings."""
    grid = build_filled_grid(deduplicate_readings(readings), SERIES_KEYS)
    return grid.select(
        *SERIES_KEYS, "bucket_start", "was_reported", *MEASURES, "queue_trend"
    )


def with_daily_lead_lag(grid: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the 24-hour lead of ``util_max`` as the label and its 24-hour lag as a feature."""
    window = series.time_ordered_window(keys)
    return grid.select(
        *keys,
        "bucket_start",
        "util_mean",
        "util_max",
        "plan_mean",
        "queue_trend",
        lead("util_max", clock.BUCKETS_PER_DAY).over(window).alias(LABEL),
        lag("util_max", clock.BUCKETS_PER_DAY).over(window).alias("lag_util_max_24h"),
    )


def labelled_rows(grid: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows with both a 24-hour lead and lag, which drops each series' first and last day."""
    return drop_unlabelled(with_daily_lead_lag(grid, keys))


def drop_unlabelled(df: DataFrame) -> DataFrame:
    """Drop ``with_daily_lead_lag`` rows whose label or lag is null."""
    return df.dropna(subset=[LABEL, "lag_util_max_24h"])


def with_calendar_features(df: DataFrame, zone: str = clock.LOCAL_ZONE) -> DataFrame:
    """Add the local time of day and weekday of each bucket."""
    values = (
        *clock.encode_time_of_day("bucket_start", zone),
        clock.day_of_week("bucket_start", zone),
    )
    return df.withColumns(dict(zip(CALENDAR_FEATURES, values)))


def cluster_load(df: DataFrame, cluster_keys: Sequence[str]) -> DataFrame:
    """Compute ``n_pools`` and ``load`` (mean usage summed across pools) per cluster and bucket."""
    return df.groupBy(*cluster_keys, "bucket_start").agg(
        count("*").alias("n_pools"), F.sum("util_mean").alias("load")
    )


def with_cluster_load(df: DataFrame, cluster_keys: Sequence[str]) -> DataFrame:
    """Add the ``load`` of each row's cluster and bucket, as defined by ``cluster_load``."""
    bucket_window = Window.partitionBy(*cluster_keys, "bucket_start")
    return df.withColumn("load", F.sum("util_mean").over(bucket_window))


def steady_window_aggregates(
    capacity: Column,
    warmup_share: float = WARMUP_SHARE,
    warmdown_days: int = WARMDOWN_DAYS,
) -> dict[str, Column]:
    """Return aggregates over a cluster's ``load`` that define its steady-state window.

    ``steady_from`` and ``steady_to`` are inclusive. The window starts when the load first exceeds
    ``warmup_share`` of capacity, or at the first bucket if it never does. Later dips are ignored.
    """
    warmup_end = F.min(when(col("load") > capacity * warmup_share, col("bucket_start")))
    return {
        "peak_load": F.max("load"),
        "warmed_up": warmup_end.isNotNull(),
        "steady_from": coalesce(warmup_end, F.min("bucket_start")),
        "steady_to": clock.shift_time(
            F.max("bucket_start"), -warmdown_days * clock.DAY_SECONDS
        ),
    }


def steady_window(
    load: DataFrame,
    capacity: DataFrame,
    cluster_keys: Sequence[str],
    warmup_share: float = WARMUP_SHARE,
    warmdown_days: int = WARMDOWN_DAYS,
) -> DataFrame:
    """Compute each cluster's ``total_capacity`` and ``steady_window_aggregates``."""
    exprs = steady_window_aggregates(col("total_capacity"), warmup_share, warmdown_days)
    aggregates = [expr.alias(name) for name, expr in exprs.items()]
    with_capacity = with_summary(load, capacity, cluster_keys).fillna(
        {"total_capacity": 0.0}
    )
    return with_capacity.groupBy(*cluster_keys).agg(
        F.max("total_capacity").alias("total_capacity"), *aggregates
    )


def build_steady_feature_rows(
    labelled: DataFrame,
    bounds: DataFrame,
    cluster_keys: Sequence[str],
    zone: str = clock.LOCAL_ZONE,
) -> DataFrame:
    """Filter labelled rows to their cluster's steady-state window and add calendar features."""
    with_bounds = with_summary(
        labelled, bounds.select(*cluster_keys, "steady_from", "steady_to"), cluster_keys
    )
    steady_rows = with_bounds.filter(
        col("bucket_start").between(col("steady_from"), col("steady_to"))
    )
    return with_calendar_features(steady_rows.select(*labelled.columns), zone)


def with_trim_counts(
    bounds: DataFrame, load: DataFrame, cluster_keys: Sequence[str]
) -> DataFrame:
    """Add the row counts before, within and after the window to ``steady_window`` output."""
    is_warmup = col("bucket_start") < col("steady_from")
    is_warmdown = ~is_warmup & (col("bucket_start") > col("steady_to"))
    conditions = {
        "n_warmup": is_warmup,
        "n_kept": ~is_warmup & ~is_warmdown,
        "n_warmdown": is_warmdown,
    }
    counts = [
        F.sum(when(condition, col("n_pools")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
    return (
        with_summary(load, bounds, cluster_keys).groupBy(*bounds.columns).agg(*counts)
    )

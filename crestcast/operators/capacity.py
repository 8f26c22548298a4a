"""Compare half-hourly series with physical GPU capacity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    lit,
    row_number,
    timestamp_seconds,
    unix_seconds,
)

from crestcast.functions import clock
from crestcast.functions.units import CPU_POOL, excess, percent_of, pool_name
from crestcast.operators import distributions
from crestcast.operators.intervals import merge_intervals
from crestcast.operators.quantiles import interpolated_quantiles
from crestcast.operators.relations import with_summary
from crestcast.runtime import materialize

UNDERUSE_PCT = 20
SATURATION_AXIS = (0, 100)


class UnknownPoolError(ValueError):
    """Raised when no rows match the requested pool name."""


def total_capacity(machines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum GPU capacity per key, or globally if ``keys`` is empty. Machines are not deduplicated."""
    return (
        machines.withColumn("gpu_type", pool_name())
        .groupBy(*keys)
        .agg(coalesce(F.sum("cap_gpu"), lit(0.0)).alias("total_capacity"))
    )


def rank_pools_by_capacity(pool_capacity: DataFrame) -> DataFrame:
    """Add each pool's share of all GPUs and its rank. The input has one row per GPU type."""
    rank_window = Window.orderBy(desc("total_capacity"), "gpu_type")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return pool_capacity.withColumns(
        {
            "weight_pct": percent_of(
                col("total_capacity"), F.sum("total_capacity").over(full_window)
            ),
            "capacity_rank": row_number().over(rank_window),
        }
    )


def with_capacity(
    series: DataFrame, machines: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add each series' ``total_capacity``, null if it has no machines."""
    return with_summary(series, total_capacity(machines, keys), keys)


def exclude_cpu_pool(series: DataFrame) -> DataFrame:
    """Filter out the CPU pool, whose machines have no GPUs."""
    return series.filter(col("gpu_type") != CPU_POOL)


def select_pool(series: DataFrame, pool: str) -> DataFrame:
    """Filter to one pool. Raise if no rows match, since the name is most likely mistyped."""
    selected = series.filter(col("gpu_type") == pool)
    if selected.isEmpty():
        raise UnknownPoolError(f"there are no rows for the pool {pool!r}")
    return selected


def filter_with_gpu_capacity(
    series: DataFrame, machines: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``total_capacity`` and keep GPU series where it is positive, so saturation is defined."""
    return with_capacity(exclude_cpu_pool(series), machines, keys).filter(
        col("total_capacity") > 0
    )


def pct_of_capacity(gpus: Column | str) -> Column:
    """Return ``gpus`` as a percentage of ``total_capacity``, or null if there is no capacity."""
    return percent_of(
        col(gpus) if isinstance(gpus, str) else gpus, col("total_capacity")
    )


def saturation(usage: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return mean usage, peak usage and mean reservation per bucket as percentages of capacity."""
    pct_columns = [
        pct_of_capacity(m).alias(f"{m}_pct")
        for m in ("util_mean", "util_max", "plan_mean")
    ]
    return usage.select(*keys, "bucket_start", "total_capacity", *pct_columns)


def reservation_waste(series: DataFrame) -> DataFrame:
    """Add ``is_waste`` and ``waste_gpus`` for GPUs reserved above the bucket's peak usage."""
    reserved = col("plan_mean")
    peak = col("util_max")
    return series.withColumns(
        {"is_waste": reserved > peak, "waste_gpus": excess(reserved, peak)}
    )


def _with_peak_quartiles(usage: DataFrame, keys: Sequence[str]) -> DataFrame:
    one_percent = coalesce("total_capacity", lit(0.0)) / 100
    return distributions.with_quartiles(usage, keys, "util_max", one_percent)


def saturation_box_stats(usage: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute peak saturation box plot statistics and the over-capacity bucket count per series."""
    box_stats = (
        _with_peak_quartiles(usage, keys)
        .groupBy(*keys, "total_capacity")
        .agg(
            count("*").alias("n_buckets"),
            *distributions.box_plot_aggregates("util_max"),
            count_if(col("util_max") > col("total_capacity")).alias("n_over_capacity"),
        )
    )
    return box_stats.select(
        *keys,
        "total_capacity",
        "n_buckets",
        *(
            pct_of_capacity(name).alias(f"{name}_pct")
            for name in ("q1", "median", "q3")
        ),
        *(pct_of_capacity(name).alias(f"whisker_{name}") for name in ("low", "high")),
        "n_outliers",
        "n_over_capacity",
    )


def saturation_outliers(usage: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return buckets whose peak saturation is outside the whiskers of ``saturation_box_stats``."""
    usage_with_quartiles = _with_peak_quartiles(
        usage.filter(col("total_capacity") > 0), keys
    )
    peak_pct = pct_of_capacity("util_max").alias("util_max_pct")
    return usage_with_quartiles.filter("is_outlier").select(
        *keys, "bucket_start", peak_pct
    )


def saturation_density(usage: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate the kernel density of each series' peak saturation, excluding idle buckets."""
    active_buckets = saturation(usage, keys).filter(col("util_max_pct") > 0)
    return distributions.kernel_density(
        active_buckets, keys, "util_max_pct", SATURATION_AXIS
    )


def weekly_peak_profile(
    usage: DataFrame, timezone: str = clock.LOCAL_ZONE
) -> DataFrame:
    """Compute the mean and exact p95 of peak saturation per GPU type, local weekday and hour."""
    group_keys = ["gpu_type", "day_of_week", "local_hour"]
    value_counts = materialize(
        usage.groupBy(
            "gpu_type",
            clock.day_of_week("bucket_start", timezone).alias("day_of_week"),
            floor(clock.hour_of_day("bucket_start", timezone))
            .cast("int")
            .alias("local_hour"),
            pct_of_capacity("util_max").alias("value"),
        ).agg(count("*").alias("weight"))
    )
    means = value_counts.groupBy(group_keys).agg(
        F.sum("weight").alias("n_buckets"),
        (F.sum(col("value") * col("weight")) / F.sum("weight")).alias("mean_pct"),
    )
    return means.join(
        interpolated_quantiles(value_counts, group_keys, {"p95_pct": 0.95}), group_keys
    )


def merge_bucket_intervals(
    bucket_intervals: DataFrame, keys: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    """Merge each series' contiguous ``[first_bucket, last_bucket]`` intervals."""
    intervals = bucket_intervals.withColumns(
        {
            "start_time": unix_seconds("first_bucket"),
            "end_time": unix_seconds("last_bucket") + clock.BUCKET_SECONDS,
        }
    )
    merged = merge_intervals(intervals, keys, aggregates)
    seconds = col("end_time") - col("start_time")
    return merged.select(
        *keys,
        timestamp_seconds("start_time").alias("first_bucket"),
        timestamp_seconds(col("end_time") - clock.BUCKET_SECONDS).alias("last_bucket"),
        floor(seconds / clock.BUCKET_SECONDS).alias("n_buckets"),
        *merged.drop(*keys, "start_time", "end_time").columns,
    )


def to_bucket_intervals(usage: DataFrame) -> DataFrame:
    """Convert rows to single-bucket intervals with ``peak_pct``, for ``merge_bucket_intervals``."""
    bucket = col("bucket_start")
    return usage.withColumns(
        {
            "first_bucket": bucket,
            "last_bucket": bucket,
            "peak_pct": pct_of_capacity("util_max"),
        }
    )


def find_underuse_intervals(
    usage: DataFrame, keys: Sequence[str], threshold_pct: int = UNDERUSE_PCT
) -> DataFrame:
    """Find contiguous intervals where peak usage stayed below ``threshold_pct`` of capacity."""
    underused_buckets = usage.filter(
        col("util_max") * 100 < col("total_capacity") * threshold_pct
    )
    idle_hours = (col("total_capacity") - col("util_mean")) / clock.BUCKETS_PER_HOUR
    aggregates = [
        F.max("peak_pct").alias("peak_pct"),
        F.sum(idle_hours).alias("idle_gpu_hours"),
    ]
    return merge_bucket_intervals(
        to_bucket_intervals(underused_buckets), keys, aggregates
    )


def pooling_gain(
    series: DataFrame, keys: Sequence[str], timezone: str = clock.LOCAL_ZONE
) -> DataFrame:
    """Compare the sum of per-series peaks with the pooled peak, per GPU type and local day.

    Peaks within one bucket are assumed to coincide, so the saving is a lower bound. Scans
    ``series`` twice.
    """
    day_keys = ["gpu_type", "local_day"]
    series_with_day = series.withColumn(
        "local_day", clock.local_day("bucket_start", timezone)
    )
    unpooled_peaks = (
        series_with_day.groupBy(*keys, "local_day")
        .agg(F.max("util_max").alias("peak"))
        .groupBy(day_keys)
        .agg(count("*").alias("n_clusters"), F.sum("peak").alias("gpus_apart"))
    )
    pooled_peaks = (
        series_with_day.groupBy(*day_keys, "bucket_start")
        .agg(F.sum("util_max").alias("peak"))
        .groupBy(day_keys)
        .agg(F.max("peak").alias("gpus_together"))
    )
    saving = percent_of(col("gpus_apart") - col("gpus_together"), col("gpus_apart"))
    return unpooled_peaks.join(pooled_peaks, day_keys).withColumn("saving_pct", saving)


def provisioning_plan(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize forecast-based provisioning per series from ``total_capacity`` and ``unit_price``.

    Each bucket's forecast is rounded up to whole GPUs. Spare capacity can be released and is priced
    as a saving. The largest shortfall is reported as ``missing_gpus``.
    """
    required_gpus = ceil(excess(col("forecast"), lit(0.0)))
    capacity = col("total_capacity")
    spare_gpu_buckets = F.sum(excess(capacity, required_gpus))
    return forecasts.groupBy(*keys, capacity).agg(
        F.max(required_gpus).alias("peak_gpus"),
        F.max(excess(required_gpus, capacity)).alias("missing_gpus"),
        (spare_gpu_buckets / clock.BUCKETS_PER_HOUR).alias("spare_gpu_hours"),
        (spare_gpu_buckets * F.max("unit_price")).alias("saving"),
    )

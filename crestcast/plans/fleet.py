"""Time series, features and saturation metrics for the fleet's monitored clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_samp, when

from crestcast.functions.units import CPU_POOL
from crestcast.operators import audit, capacity, distributions, features, series
from crestcast.runtime import broadcast_if_small, materialize
from crestcast.schemas import CLUSTER_KEYS, SERIES_KEYS
from crestcast.sources.feature_files import scan_features, write_features
from crestcast.sources.storage import resolve_output_folder
from crestcast.sources.tables import Tables


def trim_to_steady_window(labelled_df: DataFrame, machines: DataFrame) -> DataFrame:
    """Filter each cluster's rows to its steady-state window. Reads ``labelled_df`` twice."""
    load_df = features.cluster_load(labelled_df, CLUSTER_KEYS)
    window_df = features.steady_window(
        load_df, capacity.total_capacity(machines, CLUSTER_KEYS), CLUSTER_KEYS
    )
    return features.build_steady_feature_rows(
        labelled_df, broadcast_if_small(window_df), CLUSTER_KEYS
    )


def _load_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["fleet_machines"]


def _load_grid_with_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    return capacity.filter_with_gpu_capacity(
        fleet_grid(spark, data_dir), _load_machines(spark, data_dir), SERIES_KEYS
    )


def fleet_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and gap-fill readings into one half-hourly series per cluster and pool."""
    return features.fleet_grid(Tables(spark, data_dir)["pool_readings"])


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, null and duplicate readings per series, which the cleaned grid hides."""
    return audit.reading_gaps(Tables(spark, data_dir)["pool_readings"])


def fleet_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled, steady-state feature rows for every cluster and pool."""
    labelled_df = materialize(
        features.labelled_rows(fleet_grid(spark, data_dir), SERIES_KEYS)
    )
    return trim_to_steady_window(labelled_df, _load_machines(spark, data_dir))


def fleet_steady_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's steady-state window and the number of rows trimmed at each end."""
    labelled_df = features.labelled_rows(fleet_grid(spark, data_dir), SERIES_KEYS)
    load_df = materialize(features.cluster_load(labelled_df, CLUSTER_KEYS))
    capacity_df = capacity.total_capacity(_load_machines(spark, data_dir), CLUSTER_KEYS)
    return features.with_trim_counts(
        features.steady_window(load_df, capacity_df, CLUSTER_KEYS),
        load_df,
        CLUSTER_KEYS,
    )


def feature_file_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the fleet's features to CSV files and read them back."""
    features_df = fleet_features(spark, data_dir)
    path = write_features(
        features_df, resolve_output_folder(spark, output_dir), SERIES_KEYS
    )
    return scan_features(spark, path, SERIES_KEYS)


def usage_by_gpu_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage across all clusters by GPU type and time bucket."""
    by_bucket = fleet_grid(spark, data_dir).groupBy("gpu_type", "bucket_start")
    return by_bucket.agg(
        count("*").alias("n_clusters"),
        F.sum("util_mean").alias("total_usage"),
        avg("util_mean").alias("mean_usage"),
        stddev_samp("util_mean").alias("usage_stddev"),
    )


def pooling_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily savings per GPU type from pooling GPUs across clusters."""
    peaks_df = materialize(
        fleet_grid(spark, data_dir).select(*SERIES_KEYS, "bucket_start", "util_max")
    )
    return capacity.pooling_gain(peaks_df, SERIES_KEYS)


def weekly_peak_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate peak saturation across the fleet by GPU type, local weekday and hour."""
    return capacity.weekly_peak_profile(_load_grid_with_capacity(spark, data_dir))


def saturation_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' usage and reservations as a percentage of its physical capacity."""
    grid_df = capacity.exclude_cpu_pool(fleet_grid(spark, data_dir))
    with_capacity_df = capacity.with_capacity(
        grid_df, _load_machines(spark, data_dir), SERIES_KEYS
    )
    return capacity.saturation(with_capacity_df, SERIES_KEYS)


def reservation_waste_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reservations in excess of peak usage for each bucket of a cluster's first week."""
    bounds_df = series.time_bounds(
        Tables(spark, data_dir)["pool_readings"], CLUSTER_KEYS
    )
    with_capacity_df = capacity.with_capacity(
        fleet_grid(spark, data_dir), _load_machines(spark, data_dir), SERIES_KEYS
    )
    first_week_df = series.filter_first_days(
        with_capacity_df, broadcast_if_small(bounds_df), CLUSTER_KEYS
    )
    waste_pct = when(
        col("gpu_type") != CPU_POOL, capacity.pct_of_capacity("waste_gpus")
    )
    return capacity.reservation_waste(first_week_df).select(
        *SERIES_KEYS,
        "bucket_start",
        "plan_mean",
        "util_max",
        "is_waste",
        "waste_gpus",
        waste_pct.alias("waste_pct"),
    )


def peak_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure seasonality as the autocorrelation of each series' peaks over its first ten days."""
    return distributions.autocorrelation(
        fleet_grid(spark, data_dir), SERIES_KEYS, "util_max"
    )


def queue_trend_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of non-zero half-hourly queue changes for each series."""
    queue_changes_df = fleet_grid(spark, data_dir).filter(col("queue_trend") != 0)
    return distributions.kernel_density(queue_changes_df, SERIES_KEYS, "queue_trend")


def saturation_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of each series' peak saturation while the pool is active."""
    return capacity.saturation_density(
        _load_grid_with_capacity(spark, data_dir), SERIES_KEYS
    )


def saturation_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of peak saturation for each series."""
    return capacity.saturation_box_stats(
        _load_grid_with_capacity(spark, data_dir), SERIES_KEYS
    ).drop("total_capacity")


def underuse_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which a pool's peak usage stayed below 20% of its capacity."""
    return capacity.find_underuse_intervals(
        _load_grid_with_capacity(spark, data_dir), SERIES_KEYS
    )

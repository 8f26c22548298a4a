"""Chart tables for the capacity and usage reports, built from the traced cluster's feature file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_samp, when

from crestcast.functions.clock import BUCKETS_PER_DAY
from crestcast.operators import capacity, distributions, series
from crestcast.plans.feature_build import (
    ONE_CLUSTER,
    build_feature_file,
    build_steady_features,
)
from crestcast.runtime import materialize
from crestcast.schemas import POOL_KEYS
from crestcast.sources import storage
from crestcast.sources.feature_files import scan_features
from crestcast.sources.tables import Tables

# Queue trends smaller than this (in GPUs) are floating-point error from subtracting two means.
QUEUE_NOISE = 1e-9


def _first_week_waste(rows: DataFrame) -> DataFrame:
    bounds_df = series.time_bounds(rows, ONE_CLUSTER)
    return capacity.reservation_waste(
        series.filter_first_days(rows, bounds_df, ONE_CLUSTER)
    )


def build_capacity_tables(
    features: DataFrame, machines: DataFrame
) -> dict[str, DataFrame]:
    """Build the capacity report's summary and detail tables, keyed by table name."""
    capacity_df = materialize(
        capacity.with_capacity(capacity.exclude_cpu_pool(features), machines, POOL_KEYS)
    )
    first_week_df = _first_week_waste(capacity_df).select(
        *POOL_KEYS,
        "bucket_start",
        capacity.pct_of_capacity("plan_mean").alias("plan_mean_pct"),
        capacity.pct_of_capacity("util_max").alias("util_max_pct"),
        capacity.pct_of_capacity("waste_gpus").alias("waste_pct"),
    )
    mean_waste_df = first_week_df.groupBy(*POOL_KEYS).agg(
        avg("waste_pct").alias("week_waste_pct")
    )
    box_stats_df = capacity.saturation_box_stats(capacity_df, POOL_KEYS).drop(
        "n_outliers", "n_over_capacity"
    )
    return {
        "capacity_report": box_stats_df.join(mean_waste_df, "gpu_type", "left"),
        "saturation": capacity.saturation(capacity_df, POOL_KEYS),
        "saturation_outliers": capacity.saturation_outliers(capacity_df, POOL_KEYS),
        "reservation_waste_pct": first_week_df,
        "load_footprint": capacity.saturation_density(capacity_df, POOL_KEYS),
    }


def build_exploration_tables(
    features: DataFrame, pool: str | None = None
) -> dict[str, DataFrame]:
    """Build the usage summary and detail tables, keyed by table name, optionally for one pool."""
    first_week_df = _first_week_waste(features).select(
        *POOL_KEYS, "bucket_start", "plan_mean", "util_max", "is_waste", "waste_gpus"
    )
    if pool is not None:
        # The first week is defined across all pools, so compute it before filtering by pool.
        features = capacity.select_pool(features, pool)
        first_week_df = first_week_df.filter(col("gpu_type") == pool)
    acf_df = distributions.autocorrelation(features, POOL_KEYS, "util_max")
    has_queue_change = F.abs("queue_trend") > QUEUE_NOISE
    queue_change = when(has_queue_change, col("queue_trend"))
    pool_stats_df = features.groupBy(*POOL_KEYS).agg(
        count("*").alias("n_buckets"),
        F.min("bucket_start").alias("first_bucket"),
        F.max("bucket_start").alias("last_bucket"),
        avg("util_mean").alias("mean_usage"),
        count(queue_change).alias("n_queue_moves"),
        distributions.scott_bandwidth(
            stddev_samp(queue_change), count(queue_change)
        ).alias("queue_bandwidth"),
    )
    total_waste_df = first_week_df.groupBy(*POOL_KEYS).agg(
        F.sum("waste_gpus").alias("week_waste")
    )
    daily_acf_df = acf_df.filter(
        (col("lag_steps") == BUCKETS_PER_DAY) & (col("n_values") > BUCKETS_PER_DAY)
    ).select(*POOL_KEYS, col("autocorrelation").alias("daily_autocorrelation"))
    queue_cols = ["n_queue_moves", "queue_bandwidth"]
    summary_df = (
        pool_stats_df.join(total_waste_df, "gpu_type", "left")
        .join(daily_acf_df, "gpu_type", "left")
        .fillna({"week_waste": 0.0})
    )
    return {
        "usage_exploration": summary_df.select(
            *summary_df.drop(*queue_cols).columns, *queue_cols
        ),
        "usage_series": features.select(*POOL_KEYS, "bucket_start", "util_mean"),
        "reservation_waste": first_week_df,
        "autocorrelation": acf_df,
        "queue_density": distributions.kernel_density(
            features.filter(has_queue_change), POOL_KEYS, "queue_trend"
        ),
    }


def run_capacity_report(
    feature_path: str, machines: DataFrame, output_dir: str
) -> DataFrame:
    """Write the output of ``build_capacity_tables`` for a feature file and return the summary."""
    spark = machines.sparkSession
    tables = build_capacity_tables(scan_features(spark, feature_path), machines)
    return storage.write_tables(spark, tables, output_dir)["capacity_report"]


def run_usage_exploration(
    spark: SparkSession, feature_path: str, output_dir: str, pool: str | None = None
) -> DataFrame:
    """Write a feature file's exploration tables, optionally for one pool. Returns the summary."""
    tables = build_exploration_tables(scan_features(spark, feature_path), pool)
    return storage.write_tables(spark, tables, output_dir)["usage_exploration"]


def capacity_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pool's GPU capacity, share of the cluster total and rank."""
    machines = Tables(spark, data_dir)["trace_machines"]
    return capacity.rank_pools_by_capacity(capacity.total_capacity(machines, POOL_KEYS))


def capacity_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each pool's peak saturation statistics and share of capacity reserved but unused."""
    tables = Tables(spark, data_dir)
    output_path = storage.resolve_output_folder(spark, output_dir)
    feature_path = build_feature_file(tables, output_path).path
    return run_capacity_report(feature_path, tables["trace_machines"], output_path)


def usage_exploration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize each pool's mean usage, first-week waste, daily seasonality and queue changes."""
    output_path = storage.resolve_output_folder(spark, output_dir)
    feature_path = build_feature_file(Tables(spark, data_dir), output_path).path
    return run_usage_exploration(spark, feature_path, output_path)


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_steady_features(Tables(spark, data_dir)).rows


def _build_capacity_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    machines = Tables(spark, data_dir)["trace_machines"]
    return build_capacity_tables(_load_features(spark, data_dir), machines)[name]


def saturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean, peak and reserved GPUs per pool and bucket, as a percentage of capacity."""
    return _build_capacity_table(spark, data_dir, "saturation")


def saturation_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buckets where a pool's peak saturation falls outside its box plot whiskers."""
    return _build_capacity_table(spark, data_dir, "saturation_outliers")


def reservation_waste_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pool's first-week reserved but unused GPUs, as a percentage of capacity."""
    return _build_capacity_table(spark, data_dir, "reservation_waste_pct")


def load_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the kernel density estimate of each pool's non-zero peak saturation."""
    return _build_capacity_table(spark, data_dir, "load_footprint")


def usage_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pool's mean usage time series over the steady-state window."""
    return build_exploration_tables(_load_features(spark, data_dir))["usage_series"]


def reservation_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reserved, peak and wasted GPUs per pool and bucket for the first week."""
    return build_exploration_tables(_load_features(spark, data_dir))[
        "reservation_waste"
    ]


def autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure seasonality as the autocorrelation of each pool's first ten days of peak usage."""
    return build_exploration_tables(_load_features(spark, data_dir))["autocorrelation"]


def queue_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the kernel density estimate of each pool's non-zero queue changes."""
    return build_exploration_tables(_load_features(spark, data_dir))["queue_density"]

"""Build the half-hourly feature table for the forecast models from the five raw trace tables."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_seconds

from crestcast.functions.clock import LOCAL_ZONE, format_local_time
from crestcast.operators import features
from crestcast.operators.capacity import total_capacity
from crestcast.plans.timeline import build_bucket_stats
from crestcast.runtime import (
    materialize,
    materialize_with_metrics,
    observe_metrics,
    run_concurrently,
)
from crestcast.schemas import POOL_KEYS
from crestcast.sources.feature_files import VALUE_COLUMNS, scan_features, write_features
from crestcast.sources.storage import resolve_output_folder
from crestcast.sources.tables import Tables

log = logging.getLogger(__name__)

# The traces cover a single cluster, so the cluster grouping key is empty.
ONE_CLUSTER = ()


class FeatureBuildResult(NamedTuple):
    """Feature build summary. ``first_kept`` is in local time, or None if the output is empty."""

    path: str
    total_capacity: float
    warmed_up: bool
    first_kept: str | None
    n_rows: int


class SteadyFeatures(NamedTuple):
    """Feature rows, the GPU capacity used for the warm-up threshold, and whether warm-up ended."""

    rows: DataFrame
    total_capacity: float
    warmed_up: bool


def _build_labelled_rows(traces: Tables, grid: DataFrame | None = None) -> DataFrame:
    grid = features.pool_grid(build_bucket_stats(traces)) if grid is None else grid
    return features.labelled_rows(grid, POOL_KEYS)


def _get_total_capacity(traces: Tables) -> float:
    return total_capacity(traces["trace_machines"], ONE_CLUSTER).first().total_capacity


def build_steady_features(
    traces: Tables, zone: str = LOCAL_ZONE, grid: DataFrame | None = None
) -> SteadyFeatures:
    """Build features for the steady-state window from the traces or a precomputed ``grid``.

    The window bounds are collected as observed metrics while the labelled rows are materialized.
    For a single cluster they are two constants, so trimming is a filter with no extra job or join.
    """
    capacity, labelled_df = run_concurrently(
        traces.spark,
        partial(_get_total_capacity, traces),
        partial(_build_labelled_rows, traces, grid),
    )
    agg_exprs = features.steady_window_aggregates(lit(capacity))
    materialized_df, metrics = materialize_with_metrics(
        features.with_cluster_load(labelled_df, ONE_CLUSTER),
        warmed_up=agg_exprs["warmed_up"],
        first=unix_seconds(agg_exprs["steady_from"]),
        last=unix_seconds(agg_exprs["steady_to"]),
    )
    steady_df = materialized_df.filter(
        unix_seconds("bucket_start").between(metrics["first"], metrics["last"])
    )
    features_df = features.with_calendar_features(steady_df.drop("load"), zone)
    return SteadyFeatures(features_df, capacity, metrics["warmed_up"])


def build_feature_file(
    traces: Tables,
    output_dir: str,
    zone: str = LOCAL_ZONE,
    grid: DataFrame | None = None,
) -> FeatureBuildResult:
    """Write ``features.csv`` into ``output_dir`` from trace tables or files, and report on it.

    The report counts the very rows that are written, as they pass.
    """
    features_df, capacity, warmed_up = build_steady_features(traces, zone, grid)
    features_df, observation = observe_metrics(
        features_df.sortWithinPartitions(*POOL_KEYS, "bucket_start"),
        n_rows=count("*"),
        first_second=F.min(unix_seconds("bucket_start")),
    )
    path = write_features(features_df, output_dir, zone=zone)
    n_rows, min_timestamp = observation.get.values()
    result = FeatureBuildResult(
        path, capacity, warmed_up, format_local_time(min_timestamp, zone), n_rows
    )
    if not result.warmed_up:
        threshold_pct = features.WARMUP_SHARE * 100
        log.warning(
            "the load never passed %.1f%% of capacity, so no warm-up was trimmed",
            threshold_pct,
        )
    log.info("total capacity: %g GPUs", result.total_capacity)
    log.info(
        "wrote %d rows, the first at %s, to %s",
        result.n_rows,
        result.first_kept,
        result.path,
    )
    return result


def feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and read back each pool's half-hourly features and day-ahead peak label."""
    result = build_feature_file(
        Tables(spark, data_dir), resolve_output_folder(spark, output_dir)
    )
    features_df = scan_features(spark, result.path)
    return features_df.select(
        col("bucket_start").alias("datetime"), *POOL_KEYS, *VALUE_COLUMNS
    )


def cluster_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster-wide mean usage per labelled half-hour, used to detect the end of warm-up."""
    return features.cluster_load(
        _build_labelled_rows(Tables(spark, data_dir)), ONE_CLUSTER
    )


def steady_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cluster's steady-state window bounds and the kept and trimmed row counts."""
    load_df = materialize(cluster_load(spark, data_dir))
    capacity_df = total_capacity(Tables(spark, data_dir)["trace_machines"], ONE_CLUSTER)
    window_df = features.steady_window(load_df, capacity_df, ONE_CLUSTER)
    return features.with_trim_counts(window_df, load_df, ONE_CLUSTER)

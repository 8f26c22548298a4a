"""The traced cluster's history: GPU runs, queue spans, events and half-hourly time series."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crestcast.functions.clock import BUCKET_SECONDS, DAY_SECONDS, HOUR_SECONDS
from crestcast.operators import events, features, runs
from crestcast.runtime import run_concurrently
from crestcast.sources.tables import Tables

BURST_WIDTHS = (300, BUCKET_SECONDS, DAY_SECONDS)
BURST_UTC_OFFSET = 8 * HOUR_SECONDS

_RUN_KINDS = ("instances", "sensors", "tasks")


def build_gpu_runs(traces: Tables, fold_copies: bool = False) -> DataFrame:
    """Build ``runs.gpu_runs`` from the trace tables."""
    return runs.gpu_runs(*_get_join_sides(traces, *_RUN_KINDS), fold_copies=fold_copies)


def build_queue_spans(traces: Tables, fold_copies: bool = False) -> DataFrame:
    """Build ``runs.queue_spans`` from the trace tables."""
    return runs.queue_spans(*_get_join_sides(traces, "tasks", "jobs"), fold_copies)


def build_event_timeline(
    traces: Tables, fold_copies: bool = False, sliced: bool = False
) -> DataFrame:
    """Build ``events.event_timeline`` from the traces, optionally ``sliced`` for running totals."""
    instances, sensors, tasks, jobs = _get_join_sides(traces, *_RUN_KINDS, "jobs")
    samples = runs.TraceSamples.of(instances, sensors, tasks, jobs)
    joins = [
        partial(runs.gpu_runs, instances, sensors, tasks, (), fold_copies, samples[:3]),
        partial(runs.queue_spans, tasks, jobs, fold_copies, samples[2:]),
    ]
    if not sliced:
        return events.event_timeline(*run_concurrently(traces.spark, *joins))
    *joined, slicer = run_concurrently(
        traces.spark, *joins, partial(events.slicer_from_scans, samples)
    )
    return slicer(events.event_timeline(*joined))


def build_bucket_stats(traces: Tables) -> DataFrame:
    """Build ``events.bucket_stats`` from the trace tables."""
    return events.bucket_stats_from_events(
        build_event_timeline(traces, fold_copies=True, sliced=True)
    )


def _get_join_sides(traces: Tables, *kinds: str) -> list[runs.Trace]:
    return [traces.join_side(f"trace_{kind}") for kind in kinds]


def gpu_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completed worker runs that have sensor data and reserved or used a GPU."""
    return build_gpu_runs(Tables(spark, data_dir))


def task_queue_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each GPU task's queue span, from submission to start."""
    return build_queue_spans(Tables(spark, data_dir))


def event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change to a pool's used, reserved or queued GPUs, in raw trace units."""
    return build_event_timeline(Tables(spark, data_dir)).select(
        "gpu_type", *events.event_columns()
    )


def pool_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pool's running totals of used, reserved and queued GPUs after every event."""
    return events.levels_after_events(
        build_event_timeline(Tables(spark, data_dir), sliced=True)
    )


def bucket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pool's mean and peak levels per half-hour with events, without gap filling."""
    return build_bucket_stats(Tables(spark, data_dir))


def pool_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each pool's gap-filled half-hourly series of used, reserved and queued GPUs."""
    return features.pool_grid(build_bucket_stats(Tables(spark, data_dir)))


def multi_width_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pool levels by 5 minutes, half-hour and day to show how each smooths out bursts."""
    timeline = build_event_timeline(
        Tables(spark, data_dir), fold_copies=True, sliced=True
    )
    return events.multi_width_stats(timeline, BURST_WIDTHS, BURST_UTC_OFFSET)

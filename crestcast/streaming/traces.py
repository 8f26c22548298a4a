"""Live tables built from the trace streams.

The joins run inside each micro-batch rather than as stateful operators, because only there can a
skewed job or worker key be spread across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from crestcast.functions.clock import floor_to_bucket
from crestcast.functions.units import (
    to_fixed_point_parts,
    fixed_point_column_names,
    parts_to_gpus,
)
from crestcast.operators import runs
from crestcast.operators.relations import explode_rows, sum_columns
from crestcast.operators.running import cumulative_window
from crestcast.operators.skew import COPIES, salted_join
from crestcast.runtime import build_key_filter, materialize
from crestcast.schemas import TIMESTAMP, LONG, DOUBLE, POOL_KEYS, STRING, build_schema
from crestcast.sources.storage import resolve_output_folder
from crestcast.sources.stored import BatchLog, KeyedTable, PartitionedLog
from crestcast.sources.tables import FILES_PER_BATCH, Tables
from crestcast.streaming.live import LiveTable

# Each bucket's deltas are stored as exact fixed-point parts; GPU totals are recomputed from them.
_USAGE_FLOWS = fixed_point_column_names("used", "reserved")
_QUEUE_FLOWS = fixed_point_column_names("joined", "left", "queued")

_USAGE = build_schema(
    gpu_type=STRING,
    bucket_start=TIMESTAMP,
    n_started=LONG,
    n_ended=LONG,
    **dict.fromkeys(("used_close", "reserved_close", *_USAGE_FLOWS), DOUBLE),
)
_QUEUE = build_schema(
    gpu_type=STRING,
    bucket_start=TIMESTAMP,
    **dict.fromkeys(("gpus_in", "gpus_out", "queue_close", *_QUEUE_FLOWS), DOUBLE),
)

# Changing this would make lookups miss the rows written by earlier runs.
_WORKER_BUCKETS = 32

_RUN_COLUMNS = ["job_name", "task_name", "start_time", "end_time"]
_MEASURED_COLUMNS = ["cpu_usage", "gpu_wrk_util"]


def _sum_by_bucket(deltas: DataFrame, *columns: str) -> DataFrame:
    return deltas.groupBy(*POOL_KEYS, "bucket_start").agg(*sum_columns(*columns))


def _gpus_at_bucket_end(metric: str) -> Column:
    """Return the running total of ``metric``, in GPUs, at the end of each bucket."""
    return parts_to_gpus(
        metric,
        lambda part: F.sum(part).over(cumulative_window(POOL_KEYS, ["bucket_start"])),
    )


def _filter_to_batch_keys(
    batch_df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large table to the rows a small incremental batch can match, without a shuffle."""
    return materialize(build_key_filter(batch_df, keys)(table))


def pool_usage(
    instances: DataFrame, sensors: DataFrame, tasks: DataFrame, folder: str
) -> LiveTable:
    """Track run starts, run ends and closing used and reserved GPUs per pool and half-hour.

    The table stores each bucket's net change, so late-arriving runs need no other state.
    """
    table = KeyedTable(
        instances.sparkSession, f"{folder}/pool_usage", _USAGE, POOL_KEYS
    )

    def build_delta(time_col: str, sign: int) -> dict:
        n_runs = col(COPIES)
        return {
            "bucket_start": floor_to_bucket(col(time_col)),
            "n_started": n_runs * int(sign > 0),
            "n_ended": n_runs * int(sign < 0),
            **to_fixed_point_parts("used", col("gpu_wrk_util"), n_runs * sign),
            **to_fixed_point_parts("reserved", col("plan_gpu"), n_runs * sign),
        }

    def aggregate_deltas(deltas: DataFrame) -> DataFrame:
        closing_totals = {
            "used_close": _gpus_at_bucket_end("used"),
            "reserved_close": _gpus_at_bucket_end("reserved"),
        }
        return _sum_by_bucket(
            deltas, "n_started", "n_ended", *_USAGE_FLOWS
        ).withColumns(closing_totals)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        measurements = sensors.select(*runs.TASK_KEY, "worker_name", "gpu_wrk_util")
        gpu_requests = tasks.select(*runs.TASK_KEY, "plan_gpu", "gpu_type")
        if not table.is_empty():
            measurements = _filter_to_batch_keys(
                batch_df, measurements, ["worker_name"]
            )
            gpu_requests = _filter_to_batch_keys(batch_df, gpu_requests, runs.TASK_KEY)
        finished_runs = runs.positive_duration_runs(
            runs.gpu_runs(batch_df, measurements, gpu_requests, fold_copies=True)
        )
        deltas = finished_runs.select(
            *POOL_KEYS,
            explode_rows(build_delta("start_time", 1), build_delta("end_time", -1)),
        )
        table.merge(aggregate_deltas(deltas), batch_label, aggregate_deltas)

    return LiveTable(instances, table, process_batch)


def queue_depth(tasks: DataFrame, jobs: DataFrame, folder: str) -> LiveTable:
    """Track queue inflow, outflow and closing depth, in GPUs, per pool and half-hour.

    An enqueue or dequeue event with a null timestamp is dropped while its counterpart is kept, so
    the depth can drift or go negative.
    """
    table = KeyedTable(tasks.sparkSession, f"{folder}/queue_depth", _QUEUE, POOL_KEYS)

    def build_delta(time_col: str, sign: int) -> dict:
        gpu_request = col("plan_gpu")
        n_tasks = col(COPIES)
        return {
            "bucket_start": floor_to_bucket(col(time_col)),
            **to_fixed_point_parts("joined", gpu_request, n_tasks * int(sign > 0)),
            **to_fixed_point_parts("left", gpu_request, n_tasks * int(sign < 0)),
            **to_fixed_point_parts("queued", gpu_request, n_tasks * sign),
        }

    def aggregate_deltas(deltas: DataFrame) -> DataFrame:
        flow_columns = {
            "gpus_in": parts_to_gpus("joined"),
            "gpus_out": parts_to_gpus("left"),
        }
        totals = _sum_by_bucket(deltas, *_QUEUE_FLOWS)
        return totals.withColumns(
            {**flow_columns, "queue_close": _gpus_at_bucket_end("queued")}
        )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        submissions = jobs.select("job_name", "start_time")
        if not table.is_empty():
            submissions = _filter_to_batch_keys(batch_df, submissions, ["job_name"])
        spans = runs.queue_spans(batch_df, submissions, fold_copies=True)
        events = explode_rows(
            build_delta("submit_time", 1), build_delta("start_time", -1)
        )
        deltas = spans.select(*POOL_KEYS, events).dropna(subset="bucket_start")
        table.merge(aggregate_deltas(deltas), batch_label, aggregate_deltas)

    return LiveTable(tasks, table, process_batch)


def measured_runs(instances: DataFrame, sensors: DataFrame, folder: str) -> LiveTable:
    """Join completed runs to their workers' measurements, appending each distinct pair once.

    Either side can arrive arbitrarily late, so state can never be evicted. It grows as large as
    the streams, which is too large to keep on executors. The distinct rows seen so far are stored
    in a Parquet table bucketed by worker, and a small micro-batch reads only the row groups for
    its own workers.
    """
    spark = instances.sparkSession
    completed_runs = instances.dropna(subset=["start_time", "end_time"])
    combined_stream = (
        completed_runs.select("worker_name", lit(True).alias("is_run"), *_RUN_COLUMNS)
        .unionByName(
            sensors.select(
                "worker_name", lit(False).alias("is_run"), *_MEASURED_COLUMNS
            ),
            allowMissingColumns=True,
        )
        .dropna(subset="worker_name")
    )
    bucket = pmod(xxhash64("worker_name"), _WORKER_BUCKETS)
    state_path = f"{folder}/measured_runs_seen"
    state_log = PartitionedLog(
        spark, state_path, combined_stream.schema, bucket, lookup="worker_name"
    )
    table = BatchLog(
        spark, f"{folder}/measured_runs", combined_stream.drop("is_run").schema
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        incoming_df = batch_df.distinct()
        existing_df = batch_df.limit(0)
        if not state_log.is_empty():
            incoming_df = materialize(incoming_df)
            existing_df = state_log.read(partitions_of=incoming_df, before=batch_label)
            existing_df = _filter_to_batch_keys(
                incoming_df, existing_df, ["worker_name"]
            )
            incoming_df = incoming_df.subtract(existing_df)
        state_log.write(incoming_df, batch_label)
        new_df = state_log.batch(batch_label)
        # A pair is new if and only if its run is new, or an existing run has a new measurement.
        table.write(
            _join_runs_to_measurements(
                new_df, new_df.unionByName(existing_df)
            ).unionByName(_join_runs_to_measurements(existing_df, new_df)),
            batch_label,
        )

    return LiveTable(combined_stream, table, process_batch)


def _join_runs_to_measurements(
    run_source: DataFrame, measurement_source: DataFrame
) -> DataFrame:
    is_run = col("is_run")
    measurements = measurement_source.filter(~is_run).select(
        "worker_name", *_MEASURED_COLUMNS
    )
    completed_runs = run_source.filter(is_run).select("worker_name", *_RUN_COLUMNS)
    return salted_join(completed_runs, measurements, ["worker_name"], "inner")


def stream_pool_usage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update each pool's used and reserved GPUs per half-hour as finished runs arrive."""
    tables = Tables(spark, data_dir)
    live_table = pool_usage(
        tables.stream("trace_instances", files_per_batch),
        tables["trace_sensors"],
        tables["trace_tasks"],
        resolve_output_folder(spark, output_dir),
    )
    return live_table.catch_up().drop(*_USAGE_FLOWS)


def stream_queue_depth(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update each pool's queue inflow, outflow and depth per half-hour as tasks arrive."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    live_table = queue_depth(
        tables.stream("trace_tasks", files_per_batch), tables["trace_jobs"], folder
    )
    return live_table.catch_up().drop(*_QUEUE_FLOWS)


def stream_instance_sensor_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Join runs to their measurements as the two streams arrive independently."""
    tables = Tables(spark, data_dir)
    streams = (
        tables.stream(name, files_per_batch)
        for name in ("trace_instances", "trace_sensors")
    )
    return measured_runs(*streams, resolve_output_folder(spark, output_dir)).catch_up()

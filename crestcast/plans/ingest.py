"""Ingest delivered trace files and run data quality checks on the loaded traces."""

import logging
from collections.abc import Callable, Sequence
from contextlib import suppress
from functools import partial, reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from crestcast.operators import audit, skew
from crestcast.operators.relations import with_summary
from crestcast.operators.skew import is_broadcastable
from crestcast.plans.timeline import build_gpu_runs, build_queue_spans
from crestcast.runtime import map_concurrently, run_concurrently
from crestcast.schemas import TRACE_SCHEMAS
from crestcast.sources import buckets, storage, trace_files
from crestcast.sources.tables import Tables

log = logging.getLogger(__name__)


class IngestResult(NamedTuple):
    """A column profile of the loaded trace kinds and the error for each kind that failed."""

    profile: DataFrame
    failures: dict[str, Exception]


def load_trace_files(
    spark: SparkSession, files_dir: str, output_dir: str
) -> IngestResult:
    """Load a folder of trace files into ``output_dir``, where ``Tables`` can then read them.

    Instances and sensors are bucketed by worker, and tasks and jobs by job. Rejected lines
    go to ``quarantine/<kind>.parquet``. A failure in one kind does not stop the others, and a rerun
    loads only the kinds that are still missing or whose files have changed.
    """
    profiles, failures = {}, {}

    def try_load_kind(kind: str) -> None:
        try:
            profiles[kind] = _load_trace_kind(spark, files_dir, output_dir, kind)
        except (PySparkException, Py4JJavaError, OSError) as error:
            log.error("could not load the %s: %s", kind, error)
            failures[kind] = error

    map_concurrently(spark, try_load_kind, TRACE_SCHEMAS)
    if not profiles:
        raise ExceptionGroup(
            f"no trace in {files_dir} could be loaded", list(failures.values())
        )
    return IngestResult(reduce(DataFrame.unionByName, profiles.values()), failures)


def _load_trace_kind(
    spark: SparkSession, files_dir: str, output_dir: str, kind: str
) -> DataFrame:
    read = partial(trace_files.read_lines, spark, files_dir)
    lines_df = read(kind)
    version = storage.compute_version(lines_df)
    quarantine_dir = f"{output_dir}/quarantine"
    get_rejected_lines = partial(trace_files.rejected_lines, lines_df, [kind])
    rejected_df, loaded_df = run_concurrently(
        spark,
        partial(
            storage.write_once, spark, get_rejected_lines, quarantine_dir, kind, version
        ),
        partial(
            _store,
            read,
            kind,
            output_dir,
            partial(trace_files.accepted_rows, kind=kind),
        ),
    )
    profile_df = audit.profile_columns(loaded_df).select(
        lit(kind).alias("file_kind"), "*"
    )
    return with_summary(profile_df, rejected_df.agg(count("*").alias("n_rejected")), ())


def _store(
    read: Callable[[str], DataFrame],
    kind: str,
    folder: str,
    typed: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Write a trace kind's table unless it is up to date, bucketed by its join key if it has one."""
    source_df = read(kind)
    table_name = f"trace_{kind}"
    spark = source_df.sparkSession
    path = f"{folder}/{table_name}.parquet"
    if not storage.is_finished(
        spark, path, version := storage.compute_version(source_df)
    ):
        if join_key := buckets.BUCKET_KEYS.get(kind):
            join_dfs = []
            for join_kind in buckets.KINDS_BY_JOIN_KEY[join_key]:
                with suppress(FileNotFoundError, AnalysisException):
                    join_dfs.append(read(join_kind))
            n_buckets = buckets.choose_bucket_count(spark, *join_dfs)
            sample_df = (
                None
                if is_broadcastable(source_df)
                else typed(source_df.sample(skew.SAMPLED_ROWS, seed=0))
            )
            buckets.write_bucketed(
                typed(source_df), folder, table_name, join_key, n_buckets, sample_df
            )
        else:
            storage.write_table(typed(source_df), folder, table_name)
        storage.write_version_marker(spark, path, version)
    return Tables(spark, folder)[table_name]


def bucket_traces(
    traces: Tables, output_dir: str, kinds: Sequence[str] = tuple(TRACE_SCHEMAS)
) -> Tables:
    """Copy existing trace tables into the bucketed layout used by ``load_trace_files``.

    Shuffling once here avoids shuffling for two joins in every later job. A rerun copies only what changed.
    """
    store_kind = partial(
        _store, lambda kind: traces[f"trace_{kind}"], folder=output_dir
    )
    map_concurrently(traces.spark, store_kind, kinds)
    return Tables(traces.spark, output_dir)


def ingest_traces(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the delivered lines as files, load them into five typed tables and profile the tables.

    If any trace kind fails, the others are still loaded and the errors are then raised together.
    """
    folder = storage.resolve_output_folder(spark, output_dir)
    files_dir = trace_files.land_lines(Tables(spark, data_dir)["landed_lines"], folder)
    profile_df, failures = load_trace_files(spark, files_dir, folder)
    if failures:
        raise ExceptionGroup(
            f"not loaded: {', '.join(sorted(failures))}", list(failures.values())
        )
    return profile_df


def _load_accepted_rows(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return trace_files.accepted_rows(Tables(spark, data_dir)["landed_lines"], kind)


def parse_job_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered job file into typed rows."""
    return _load_accepted_rows(spark, data_dir, "jobs")


def parse_task_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered task file into typed rows."""
    return _load_accepted_rows(spark, data_dir, "tasks")


def parse_instance_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered instance file into typed rows."""
    return _load_accepted_rows(spark, data_dir, "instances")


def parse_sensor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered sensor file into typed rows."""
    return _load_accepted_rows(spark, data_dir, "sensors")


def parse_machine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered machine file into typed rows."""
    return _load_accepted_rows(spark, data_dir, "machines")


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered lines that fail schema validation, with the rejection reason."""
    return trace_files.rejected_lines(Tables(spark, data_dir)["landed_lines"])


def trace_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the five trace tables for duplicates, key conflicts, orphan rows and invalid intervals."""
    tables = Tables(spark, data_dir)
    return audit.audit_integrity({name: tables[name] for name in audit.INTENDED_KEYS})


def uncounted_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the reserved GPUs excluded from the usage series, by pool and reason."""
    tables = Tables(spark, data_dir)
    return audit.uncounted_reservations(
        tables["trace_instances"], tables["trace_sensors"], tables["trace_tasks"]
    )


def _build_bucketed_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None, *kinds: str
) -> Tables:
    return bucket_traces(
        Tables(spark, data_dir), storage.resolve_output_folder(spark, output_dir), kinds
    )


def bucketed_gpu_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write instances and sensors bucketed by worker, then build GPU runs from those tables."""
    return build_gpu_runs(
        _build_bucketed_tables(
            spark, data_dir, output_dir, "instances", "sensors", "tasks"
        )
    )


def bucketed_queue_spans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write tasks and jobs bucketed by job, then build queue spans from those tables."""
    return build_queue_spans(
        _build_bucketed_tables(spark, data_dir, output_dir, "tasks", "jobs")
    )

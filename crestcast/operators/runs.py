"""Join the trace tables into GPU runs and queue intervals.

Join keys are compared exactly and null keys never match. Inputs are not deduplicated, so duplicate
keys cause fan-out, which ``audit`` measures. A single job or duplicated row can dominate a trace,
so joins are salted where needed. ``fold_copies`` (see ``skew.salted_join``) is for callers that can
weight rows by their copy count. Two ``Bucketed`` traces use a bucketed join.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from crestcast.functions.units import pool_name
from crestcast.operators.skew import (
    Bucketed,
    KeptSample,
    SkewedKeyDetector,
    to_dataframe,
    bucketed_join,
    salted_join,
    select_with_counts,
)
from crestcast.runtime import estimated_bytes

TASK_KEY = ["job_name", "task_name"]
MEASURES = ("cpu_usage", "gpu_wrk_util")
UNKNOWN_USER = "unknown"

Trace = DataFrame | Bucketed

# One sample per joined trace, in the same order as the traces.
Samples = Sequence[KeptSample]

_WORKER_AND_TASK = (["worker_name"], TASK_KEY)
_JOB_KEY = ["job_name"]


class TraceSamples(NamedTuple):
    """One sample per joined trace, used to estimate both key skew and the time distribution."""

    instances: KeptSample
    sensors: KeptSample
    tasks: KeptSample
    jobs: KeptSample

    @classmethod
    def of(
        cls, instances: Trace, sensors: Trace, tasks: Trace, jobs: Trace
    ) -> "TraceSamples":
        """Create a lazily evaluated sample of each trace."""
        sample = SkewedKeyDetector().sample
        return cls(
            sample(to_dataframe(instances), _WORKER_AND_TASK, "start_time", "end_time"),
            sample(to_dataframe(sensors), _WORKER_AND_TASK),
            sample(
                to_dataframe(tasks),
                [TASK_KEY, _JOB_KEY],
                "start_time",
                "plan_gpu",
                "gpu_type",
            ),
            sample(to_dataframe(jobs), [_JOB_KEY], "start_time"),
        )

    def n_bytes(self) -> int:
        """Return the estimated total size of the source trace files."""
        return sum(estimated_bytes(sample.source) for sample in self)


def _join(
    left: Trace,
    right: Trace,
    key: str,
    how: str,
    fold_copies: bool,
    samples: Samples | None,
) -> DataFrame:
    if isinstance(left, Bucketed) and isinstance(right, Bucketed):
        return bucketed_join(left, right, how, fold_copies)
    source_kwargs = (
        {"left_sources": samples[:1], "right_source": samples[1]} if samples else {}
    )
    left = to_dataframe(left)
    right = to_dataframe(right)
    return salted_join(
        left, right, [key], how, fold_copies=fold_copies, **source_kwargs
    )


def join_instance_usage(
    instances: Trace,
    sensors: Trace,
    fold_copies: bool = False,
    samples: Samples | None = None,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Inner join instances that have a start and end time to their sensor measurements."""
    has_times = col("start_time").isNotNull() & col("end_time").isNotNull()
    valid_instances = instances.transform(lambda rows: rows.filter(has_times))
    measurements = sensors.transform(lambda rows: rows.select("worker_name", *measures))
    return _join(
        valid_instances, measurements, "worker_name", "inner", fold_copies, samples
    )


def join_task_plans(
    rows: DataFrame,
    plans: DataFrame,
    *sources: DataFrame | KeptSample,
    plan_sample: KeptSample | None = None,
    fold_copies: bool = False,
) -> DataFrame:
    """Left join task ``plans`` onto ``rows``, the result of a salted join of ``sources``."""
    return salted_join(
        rows,
        plans,
        TASK_KEY,
        "left",
        spread_by=["worker_name", "salt"],
        left_sources=sources,
        right_source=plan_sample,
        fold_copies=fold_copies,
    )


def gpu_runs(
    instances: Trace,
    sensors: Trace,
    tasks: Trace,
    task_columns: Sequence[str] = (),
    fold_copies: bool = False,
    samples: Samples | None = None,
    measures: Sequence[str] | None = None,
) -> DataFrame:
    """Return measured instances with a start and end time that reserved or used a GPU.

    Null amounts are preserved. Counting duplicates must read every retained column, so
    ``fold_copies`` omits CPU usage unless it is listed in ``measures``.
    """
    measures = measures or (["gpu_wrk_util"] if fold_copies else MEASURES)
    plans = to_dataframe(tasks).select(*TASK_KEY, "plan_gpu", "gpu_type", *task_columns)
    if samples is None:
        sample = SkewedKeyDetector().sample
        samples = [
            sample(to_dataframe(trace), _WORKER_AND_TASK)
            for trace in (instances, sensors)
        ]
        samples.append(sample(plans, [TASK_KEY]))
    *usage_samples, task_sample = samples
    usage = join_instance_usage(
        instances, sensors, fold_copies, usage_samples, measures
    )
    usage_with_plans = join_task_plans(
        usage, plans, *usage_samples, plan_sample=task_sample, fold_copies=fold_copies
    )
    return select_with_counts(
        usage_with_plans.filter((col("plan_gpu") > 0) | (col("gpu_wrk_util") > 0)),
        *TASK_KEY,
        "worker_name",
        "machine",
        pool_name(),
        "start_time",
        "end_time",
        "plan_gpu",
        *measures,
        *task_columns,
    )


def positive_duration_runs(runs: DataFrame) -> DataFrame:
    """Filter ``gpu_runs`` to positive durations and fill null GPU amounts with zero."""
    valid_runs = runs.filter(col("end_time") > col("start_time"))
    return valid_runs.fillna(0.0, ["plan_gpu", "gpu_wrk_util"])


def gpu_tasks(tasks: DataFrame) -> DataFrame:
    """Return tasks that requested a GPU, with ``gpu_type`` set to the pool name."""
    return tasks.filter(col("plan_gpu") > 0).withColumn("gpu_type", pool_name())


def queue_spans(
    tasks: Trace, jobs: Trace, fold_copies: bool = False, samples: Samples | None = None
) -> DataFrame:
    """Return each GPU task's queue interval, from job submission to task start.

    Either time may be null, and a start before the submission gives a negative wait.
    """
    submit_time = col("start_time").alias("submit_time")
    submissions = jobs.transform(lambda rows: rows.select("job_name", submit_time))
    wait_seconds = (col("start_time") - col("submit_time")).alias("wait_seconds")
    requests = tasks.transform(gpu_tasks)
    joined = _join(requests, submissions, "job_name", "left", fold_copies, samples)
    return select_with_counts(
        joined,
        *TASK_KEY,
        "gpu_type",
        "plan_gpu",
        "submit_time",
        "start_time",
        wait_seconds,
    )


def job_owners(jobs: DataFrame) -> DataFrame:
    """Return one ``user_name`` per job (the minimum) to avoid fan-out in later joins."""
    return jobs.groupBy("job_name").agg(F.min("user_name").alias("user_name"))


def gpu_tasks_with_owner(tasks: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the plans of ``gpu_tasks`` with their job's ``user_name``."""
    plans = gpu_tasks(tasks).select(*TASK_KEY, "plan_gpu", "gpu_type")
    joined = salted_join(
        plans, job_owners(jobs), ["job_name"], "left", right_is_unique=True
    )
    return joined.drop("salt").fillna({"user_name": UNKNOWN_USER})

"""Queue backlog and wait time metrics. All functions take the output of ``runs.queue_spans``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    struct,
    try_divide,
    when,
)

from crestcast.functions.clock import LOCAL_ZONE, floor_to_bucket
from crestcast.functions.units import to_fixed_point_parts, parts_to_gpus
from crestcast.operators.features import CALENDAR_FEATURES, with_calendar_features
from crestcast.operators.quantiles import interpolated_quantiles
from crestcast.operators.relations import explode_rows, sum_columns
from crestcast.operators.running import running_sums
from crestcast.operators.series import TRAIN_PCT
from crestcast.operators.skew import row_multiplicity, join_summary
from crestcast.runtime import materialize

_SPAN_COLUMNS = ("job_name", "task_name", "gpu_type", "submit_time")
_BACKLOG_COLUMNS = ("tasks_ahead", "gpus_ahead")

# Task features available at job submission time.
WAIT_FEATURES = ("plan_gpu", *_BACKLOG_COLUMNS, *CALENDAR_FEATURES)


def backlog_at_submission(spans: DataFrame) -> DataFrame:
    """Return each span with the number of tasks and GPUs already queued in its pool at submission."""
    return _with_backlog(spans).select(
        *_SPAN_COLUMNS, *_BACKLOG_COLUMNS, "wait_seconds"
    )


def build_wait_examples(
    spans: DataFrame, train_pct: int = TRAIN_PCT, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return ``backlog_at_submission`` rows with ``WAIT_FEATURES`` and a temporal train/test split.

    A pool's cutoff is the first submission after its earliest ``train_pct`` percent. ``is_test``
    marks spans submitted at or after the cutoff. Of the rest, ``is_train`` marks those that started
    before it, since only their wait times were known by then. Time of day is truncated to minutes.
    """
    backlog = materialize(_with_backlog(spans))
    n_before_cutoff = floor(count("*") * train_pct / 100).alias("n_early")
    with_counts = join_summary(
        backlog, backlog.groupBy("gpu_type").agg(n_before_cutoff), ["gpu_type"]
    )
    at_cutoff = with_counts.filter(col("position") == col("n_early") + 1)
    cutoffs = at_cutoff.select("gpu_type", col("submit_time").alias("cutoff"))

    is_test = coalesce(col("submit_time") >= col("cutoff"), lit(False))
    is_train = ~is_test & coalesce(col("start_time") < col("cutoff"), lit(False))
    by_minute = backlog.withColumn(
        "bucket_start", floor_to_bucket(col("submit_time"), 60)
    )
    return with_calendar_features(
        join_summary(by_minute, cutoffs, ["gpu_type"], "left"), zone
    ).select(
        *_SPAN_COLUMNS,
        *WAIT_FEATURES,
        "wait_seconds",
        is_train.alias("is_train"),
        is_test.alias("is_test"),
    )


def _with_backlog(spans: DataFrame) -> DataFrame:
    """Add each span's backlog and per-pool ``position``, dropping spans with no submit time.

    To avoid a self-join, each span emits dequeue (-1), probe (0) and enqueue (+1) events into one
    running sum. Simultaneous events sort in that order, so the backlog excludes tasks that start or
    are submitted at the same time as the probe. Spans must not be pre-aggregated.
    """
    submit_time = col("submit_time")
    start_time = col("start_time")
    was_queued = start_time.isNull() | (start_time > submit_time)
    events = explode_rows(
        {"move_time": when(was_queued, start_time), "move": -1},
        {"move_time": submit_time, "move": 0},
        {"move_time": when(was_queued, submit_time), "move": 1},
    )
    is_probe = col("move") == 0
    span = struct("job_name", "task_name", "start_time", "wait_seconds")
    timeline = (
        spans.filter(submit_time.isNotNull())
        .select("*", events)
        .filter(col("move_time").isNotNull())
        .select(
            "gpu_type",
            "move_time",
            "move",
            "plan_gpu",
            when(is_probe, span).alias("stay"),
        )
    )
    terms = {
        "position": is_probe.cast("int"),
        "tasks_ahead": col("move"),
        **to_fixed_point_parts("ahead", col("plan_gpu"), col("move")),
    }
    return (
        running_sums(timeline, ["gpu_type"], ["move_time", "move"], terms)
        .filter(is_probe)
        .select(
            "stay.*",
            "gpu_type",
            "plan_gpu",
            col("move_time").alias("submit_time"),
            "position",
            "tasks_ahead",
            parts_to_gpus("ahead").alias("gpus_ahead"),
        )
    )


def wait_stats(spans: DataFrame) -> DataFrame:
    """Compute counts and the mean, exact median, exact p95 and max wait per pool and request size.

    Spans may be pre-aggregated with row counts.
    """
    keys = ["gpu_type", "plan_gpu"]
    row_count = row_multiplicity(spans)
    never_started = when(col("start_time").isNull(), row_count).otherwise(0)
    wait_counts = materialize(
        spans.groupBy(*keys, col("wait_seconds").alias("value")).agg(
            F.sum(row_count).alias("weight"),
            F.sum(never_started).alias("n_never_started"),
        )
    )
    has_wait_time = col("value").isNotNull()
    n_waits = F.sum(when(has_wait_time, col("weight")).otherwise(0))
    totals = wait_counts.groupBy(keys).agg(
        F.sum("weight").alias("n_spans"),
        *sum_columns("n_never_started"),
        n_waits.alias("n_waits"),
        try_divide(F.sum(col("value") * col("weight")), n_waits).alias("mean_wait"),
        F.max("value").alias("max_wait"),
    )
    probabilities = {"median_wait": 0.5, "p95_wait": 0.95}
    quantiles = interpolated_quantiles(
        wait_counts.filter(has_wait_time), keys, probabilities
    )
    return totals.join(quantiles, keys, "left").select(
        *keys,
        "n_spans",
        "n_never_started",
        "n_waits",
        "mean_wait",
        *probabilities,
        "max_wait",
    )

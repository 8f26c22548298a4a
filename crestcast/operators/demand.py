"""Concurrent GPU demand per pool, machine or user.

Every function takes the output of ``runs.positive_duration_runs``, with or without duplicates
collapsed to counts. A run covers the half-open interval ``[start_time, end_time)``, so back-to-back
runs do not overlap.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    least,
    lit,
    struct,
    timestamp_seconds,
    when,
)

from crestcast.functions import clock
from crestcast.functions.units import (
    to_fixed_point_parts,
    fixed_point_column_names,
    parts_to_gpus,
)
from crestcast.operators import intervals
from crestcast.operators.quantiles import values_at_ranks
from crestcast.operators.relations import explode_rows, sum_columns, top_n_per_key
from crestcast.operators.series import fill_gaps
from crestcast.operators.skew import row_multiplicity, null_safe_isin
from crestcast.runtime import broadcast_if_small, materialize
from crestcast.schemas import POOL_KEYS

DURATION_PCTS = (50, 75, 90, 95, 99, 100)
PEAK_CONTRIBUTORS = 5

# Maps each demand level to the column holding a run's contribution to it.
_LEVEL_SOURCE_COLUMNS = {"used": "gpu_wrk_util", "reserved": "plan_gpu"}


def _duration_seconds() -> Column:
    return col("end_time") - col("start_time")


def demand_steps(
    runs: DataFrame, keys: Sequence[str], has_bursts: bool = True
) -> DataFrame:
    """Build ``used`` and ``reserved`` GPU step functions per key with ``intervals.sum_overlapping``."""
    for level, source_column in _LEVEL_SOURCE_COLUMNS.items():
        runs = runs.withColumns(to_fixed_point_parts(level, col(source_column)))
    steps = intervals.sum_overlapping(
        runs,
        keys,
        fixed_point_column_names(*_LEVEL_SOURCE_COLUMNS),
        has_bursts=has_bursts,
    )
    gpu_columns = {level: parts_to_gpus(level) for level in _LEVEL_SOURCE_COLUMNS}
    return steps.withColumns(gpu_columns).drop(
        *fixed_point_column_names(*_LEVEL_SOURCE_COLUMNS)
    )


def time_weighted_usage(runs: DataFrame) -> DataFrame:
    """Compute the time-weighted mean and exact peak of each demand level per pool and half-hour."""
    aggregates = {}
    for level in _LEVEL_SOURCE_COLUMNS:
        aggregates[f"{level}_mean"] = (
            F.sum(col(level) * _duration_seconds()) / clock.BUCKET_SECONDS
        )
        aggregates[f"{level}_peak"] = F.max(level)
    active_buckets = (
        intervals.split_by_period(
            demand_steps(runs, POOL_KEYS), clock.BUCKET_SECONDS, "bucket"
        )
        .groupBy(*POOL_KEYS, timestamp_seconds("bucket").alias("bucket_start"))
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    zero_if_idle = [
        when(col("was_reported"), col(name)).otherwise(0.0).alias(name)
        for name in aggregates
    ]
    return fill_gaps(active_buckets, POOL_KEYS).select(
        *POOL_KEYS, "bucket_start", *zero_if_idle
    )


def overcommit_episodes(runs: DataFrame, pool_capacity: DataFrame) -> DataFrame:
    """Find contiguous intervals where a pool's reserved GPUs exceeded its capacity."""
    excess_gpus = col("reserved") - col("total_capacity")
    overcommitted_steps = (
        demand_steps(runs, POOL_KEYS)
        .join(broadcast_if_small(pool_capacity), "gpu_type")
        .filter(col("reserved") > col("total_capacity"))
        .withColumn(
            "excess_gpu_hours", excess_gpus * _duration_seconds() / clock.HOUR_SECONDS
        )
    )
    max_aggregates = [
        F.max(name).alias(name) for name in ("total_capacity", "reserved")
    ]
    episodes = intervals.merge_steps(
        overcommitted_steps,
        POOL_KEYS,
        [*max_aggregates, *sum_columns("excess_gpu_hours")],
    )
    return episodes.withColumnsRenamed(
        {"start_time": "from_time", "end_time": "to_time", "reserved": "peak_reserved"}
    )


def machine_peak_load(
    runs: DataFrame, machines: DataFrame, bursty_machines: Collection[str] | None = None
) -> DataFrame:
    """Compute peak demand, busy time and overcommitted time for each machine in ``machines``.

    Passing ``bursty_machines`` does not affect results, but saves two shuffles for other machines.
    """
    has_machine = col("machine").isNotNull()
    machine_capacity = (
        machines.filter(has_machine)
        .groupBy("machine")
        .agg(coalesce(F.max("cap_gpu"), lit(0.0)).alias("cap_gpu"))
    )
    overbooked_seconds = when(col("reserved") > col("cap_gpu"), _duration_seconds())
    load = (
        _machine_steps(runs.filter(has_machine), bursty_machines)
        .join(broadcast_if_small(machine_capacity), "machine")
        .groupBy("machine")
        .agg(
            F.sum("n_started").alias("n_runs"),
            F.max("reserved").alias("peak_reserved"),
            F.max("used").alias("peak_used"),
            F.sum(_duration_seconds()).alias("busy_seconds"),
            F.sum(overbooked_seconds).alias("overbooked_seconds"),
        )
    )
    return machine_capacity.join(load, "machine", "left").fillna(0)


def _machine_steps(
    runs: DataFrame, bursty_machines: Collection[str] | None
) -> DataFrame:
    if not bursty_machines:
        return demand_steps(runs, ["machine"], has_bursts=bursty_machines is None)
    is_bursty = null_safe_isin("machine", bursty_machines)
    non_bursty_steps = demand_steps(
        runs.filter(~is_bursty), ["machine"], has_bursts=False
    )
    return non_bursty_steps.unionByName(
        demand_steps(runs.filter(is_bursty), ["machine"])
    )


def peak_demand(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's peak GPU reservation, when it first occurred, and usage at that time."""
    steps = demand_steps(runs.filter(col("plan_gpu") > 0), keys)
    peaks = steps.groupBy(*keys).agg(
        F.sum("n_started").alias("n_runs"), _earliest_peak("reserved", "used")
    )
    return peaks.select(
        *keys,
        "n_runs",
        col("peak.reserved").alias("peak_reserved"),
        col("peak.start_time").alias("peak_time"),
        col("peak.used").alias("used_at_peak"),
    )


def _earliest_peak(level: str, *extra_columns: str) -> Column:
    return F.max(struct(level, -col("start_time"), "start_time", *extra_columns)).alias(
        "peak"
    )


def load_duration_curve(
    runs: DataFrame, time_pcts: Sequence[int] = DURATION_PCTS
) -> DataFrame:
    """Compute the minimum GPUs that cover each pool's demand for the given percentages of time.

    A pool's time range spans its first start to its last end, including idle periods.
    """
    curve_keys = [*POOL_KEYS, "level"]
    unpivoted_levels = explode_rows(
        *({"level": level, "value": col(level)} for level in _LEVEL_SOURCE_COLUMNS)
    )
    busy_durations = materialize(
        demand_steps(runs, POOL_KEYS)
        .select(*POOL_KEYS, "start_time", "end_time", unpivoted_levels)
        .groupBy(*curve_keys, "value")
        .agg(F.sum(_duration_seconds()).alias("weight"), *_time_range_aggregates())
    )
    idle_durations = (
        busy_durations.groupBy(curve_keys)
        .agg(*sum_columns("weight"), *_time_range_aggregates())
        .withColumns({"value": lit(0.0), "weight": _duration_seconds() - col("weight")})
        .filter(col("weight") > 0)
    )
    total = col("total")
    ranks = {f"p{pct}": least(total * pct / 100, total) for pct in time_pcts}
    points = values_at_ranks(
        busy_durations.unionByName(idle_durations), curve_keys, ranks
    ).select(
        *curve_keys,
        explode_rows(*({"time_pct": pct, "gpus": col(f"p{pct}")} for pct in time_pcts)),
    )
    return points.groupBy(*POOL_KEYS, "time_pct").agg(
        *(
            F.max(when(col("level") == level, col("gpus"))).alias(f"{level}_gpus")
            for level in _LEVEL_SOURCE_COLUMNS
        )
    )


def _time_range_aggregates() -> list[Column]:
    return [
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
    ]


def daily_peak_contributors(
    runs: DataFrame, n_jobs: int = PEAK_CONTRIBUTORS, timezone: str = clock.LOCAL_ZONE
) -> DataFrame:
    """Return the top jobs by GPU usage at the time of each pool's daily usage peak."""
    day_keys = [*POOL_KEYS, "local_day"]
    used_parts = to_fixed_point_parts(
        "used", col("gpu_wrk_util"), row_multiplicity(runs)
    )
    active_runs = runs.filter(col("gpu_wrk_util") > 0).withColumns(used_parts)
    active_runs = materialize(
        active_runs.select(
            *POOL_KEYS, "job_name", "start_time", "end_time", *used_parts
        )
    )
    peaks = (
        intervals.split_by_day(
            intervals.sum_overlapping(active_runs, POOL_KEYS, list(used_parts)),
            timezone,
        )
        .withColumn("used", parts_to_gpus("used"))
        .groupBy(day_keys)
        .agg(_earliest_peak("used"))
        .select(
            *day_keys,
            col("peak.used").alias("peak_used"),
            col("peak.start_time").alias("peak_time"),
        )
    )
    peak_time = col("peak_time")
    contributions = (
        intervals.split_by_day(
            active_runs.filter(col("job_name").isNotNull()), timezone
        )
        .join(broadcast_if_small(peaks), day_keys)
        .filter((col("start_time") <= peak_time) & (peak_time < col("end_time")))
        .groupBy(*day_keys, "peak_used", "peak_time", "job_name")
        .agg(parts_to_gpus("used", F.sum).alias("job_used"))
    )
    ranked = top_n_per_key(
        contributions, day_keys, [desc("job_used"), "job_name"], n_jobs, "job_rank"
    )
    return ranked.select(
        *day_keys, "job_rank", "job_name", "job_used", "peak_used", "peak_time"
    )

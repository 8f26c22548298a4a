"""Run and queue reports for the traced cluster: peaks, overcommitment, wait times and waste."""

from pyspark.sql import DataFrame, SparkSession

from crestcast.operators import (
    accounting,
    demand,
    queueing,
    rightsizing,
    runs,
    sketches,
)
from crestcast.operators.capacity import total_capacity
from crestcast.operators.intervals import keys_with_bursts
from crestcast.plans.timeline import build_gpu_runs, build_queue_spans
from crestcast.runtime import materialize
from crestcast.schemas import POOL_KEYS
from crestcast.sources.tables import Tables


def _load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.positive_duration_runs(
        build_gpu_runs(Tables(spark, data_dir), fold_copies=True)
    )


def _load_runs_with_owner(tables: Tables) -> DataFrame:
    # Only runs with a task have a reservation, so join owners to the much smaller tasks table.
    tasks_df = materialize(
        runs.gpu_tasks_with_owner(tables["trace_tasks"], tables["trace_jobs"])
    )
    instances_df = tables.join_side("trace_instances")
    sensors_df = tables.join_side("trace_sensors")
    runs_df = runs.gpu_runs(
        instances_df, sensors_df, tasks_df, ["user_name"], fold_copies=True
    )
    return runs.positive_duration_runs(runs_df)


def time_weighted_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time-weighted mean and exact peak usage and reservation per pool and half-hour."""
    return demand.time_weighted_usage(_load_runs(spark, data_dir))


def overcommit_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which a pool's reserved GPUs exceeded its physical capacity."""
    capacity_df = total_capacity(Tables(spark, data_dir)["trace_machines"], POOL_KEYS)
    return demand.overcommit_episodes(_load_runs(spark, data_dir), capacity_df)


def machine_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's peak reservation, peak usage, busy time and overcommitted time."""
    machines_df = Tables(spark, data_dir)["trace_machines"]
    burst_keys = keys_with_bursts(Tables(spark, data_dir)["trace_instances"], "machine")
    return demand.machine_peak_load(
        _load_runs(spark, data_dir), machines_df, burst_keys
    )


def user_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak concurrent GPU reservation per user and pool, as a basis for quotas."""
    return demand.peak_demand(
        _load_runs_with_owner(Tables(spark, data_dir)), ["user_name", *POOL_KEYS]
    )


def load_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the GPUs needed to cover each pool's demand for a given percentage of the time."""
    return demand.load_duration_curve(_load_runs(spark, data_dir))


def daily_peak_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five jobs by contribution to each pool's daily usage peak."""
    return demand.daily_peak_contributors(_load_runs(spark, data_dir))


def backlog_at_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each GPU task's wait time and its pool's backlog at submission time."""
    return queueing.backlog_at_submission(build_queue_spans(Tables(spark, data_dir)))


def queue_wait_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wait time statistics for GPU requests by pool and request size."""
    return queueing.wait_stats(
        build_queue_spans(Tables(spark, data_dir), fold_copies=True)
    )


def user_waste_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost of reserved but unused GPU time per user and pool."""
    tables = Tables(spark, data_dir)
    return accounting.user_waste_cost(
        _load_runs(spark, data_dir), tables["trace_jobs"], tables["gpu_prices"]
    )


def request_rightsizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend reservations that cover 95% of each user's runs, with their backtested cost."""
    tables = Tables(spark, data_dir)
    return rightsizing.suggest_requests(
        _load_runs_with_owner(tables), tables["gpu_prices"]
    )


def top_wasteful_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 jobs in each pool by reserved but unused GPU time."""
    return accounting.top_wasteful_jobs(_load_runs(spark, data_dir))


def daily_gpu_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reserved and used GPU-hours per job, pool and local day."""
    return accounting.daily_gpu_hours(_load_runs(spark, data_dir))


def approx_run_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of run usage, reservation and duration per pool."""
    return sketches.run_quantiles(_load_runs(spark, data_dir))


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and weekly distinct counts of active jobs, workers and machines per pool."""
    return sketches.active_counts(_load_runs(spark, data_dir))


def approx_usage_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of the usage-to-reservation ratio across each pool's runs."""
    return sketches.usage_density(_load_runs(spark, data_dir))

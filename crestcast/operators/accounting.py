"""Accounting of reserved, used and wasted GPU time.

Takes the output of ``runs.positive_duration_runs``, with or without duplicates collapsed to counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from crestcast.functions import clock
from crestcast.functions.units import excess, percent_of, percent_to_gpus
from crestcast.operators.costs import TIE_DECIMALS, with_prices
from crestcast.operators.intervals import split_by_day
from crestcast.operators.relations import sum_columns, top_n_per_key
from crestcast.operators.runs import UNKNOWN_USER, job_owners
from crestcast.operators.skew import row_multiplicity
from crestcast.runtime import materialize

TOP_WASTEFUL_JOBS_LIMIT = 20


def gpu_hours(gpu_pct: Column) -> Column:
    """Aggregate a GPU percentage held from ``start_time`` to ``end_time`` into GPU-hours."""
    seconds = excess(col("end_time"), col("start_time"))
    return percent_to_gpus(F.sum(gpu_pct * seconds)) / clock.HOUR_SECONDS


def _gpu_hour_aggregates(runs: DataFrame) -> list[Column]:
    multiplicity = row_multiplicity(runs)
    reserved = col("plan_gpu") * multiplicity
    used = col("gpu_wrk_util") * multiplicity
    return [
        F.sum(multiplicity).alias("n_runs"),
        gpu_hours(reserved).alias("reserved_gpu_hours"),
        gpu_hours(used).alias("used_gpu_hours"),
        gpu_hours(excess(reserved, used)).alias("wasted_gpu_hours"),
    ]


def gpu_hours_per_job(runs: DataFrame) -> DataFrame:
    """Aggregate GPU-hours per job and pool. One run's overuse never offsets another's waste."""
    return runs.groupBy("job_name", "gpu_type").agg(*_gpu_hour_aggregates(runs))


def daily_gpu_hours(runs: DataFrame, timezone: str = clock.LOCAL_ZONE) -> DataFrame:
    """Aggregate reserved and used GPU-hours per non-null job name, pool and local day."""
    daily_runs = split_by_day(runs.filter(col("job_name").isNotNull()), timezone)
    daily_totals = daily_runs.groupBy("job_name", "gpu_type", "local_day").agg(
        *_gpu_hour_aggregates(runs)
    )
    return daily_totals.drop("wasted_gpu_hours")


def user_waste_cost(runs: DataFrame, jobs: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute GPU-hours and waste cost per user and pool. The cost is null for unpriced pools."""
    by_user = (
        gpu_hours_per_job(runs)
        .join(job_owners(jobs), "job_name", "left")
        .fillna({"user_name": UNKNOWN_USER})
        .groupBy("user_name", "gpu_type")
        .agg(
            *sum_columns(
                "n_runs", "reserved_gpu_hours", "used_gpu_hours", "wasted_gpu_hours"
            )
        )
    )
    cost = col("wasted_gpu_hours") * clock.BUCKETS_PER_HOUR * col("unit_price")
    return with_prices(by_user, prices, "left").select(
        *by_user.columns, cost.alias("waste_cost")
    )


def top_wasteful_jobs(
    runs: DataFrame, n_jobs: int = TOP_WASTEFUL_JOBS_LIMIT
) -> DataFrame:
    """Return each pool's top jobs by wasted GPU-hours, with their share of its total waste."""
    wasted = col("wasted_gpu_hours")
    by_job = materialize(
        gpu_hours_per_job(runs)
        .filter(wasted > 0)
        .select("gpu_type", "job_name", "n_runs", wasted)
    )
    pool_waste = by_job.groupBy("gpu_type").agg(F.sum(wasted).alias("pool_waste"))
    named_jobs = by_job.filter(col("job_name").isNotNull())
    order_by = [F.round(wasted, TIE_DECIMALS).desc(), "job_name"]
    share = percent_of(wasted, col("pool_waste")).alias("share_pct")
    return (
        top_n_per_key(named_jobs, ["gpu_type"], order_by, n_jobs, "job_rank")
        .join(pool_waste, "gpu_type")
        .select("gpu_type", "job_rank", "job_name", "n_runs", wasted, share)
    )

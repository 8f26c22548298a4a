"""Estimates over all runs, in bounded memory.

Every function takes the output of ``runs.positive_duration_runs``, with or without copy counts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    date_sub,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    weekday,
    when,
)

from crestcast.functions.clock import LOCAL_ZONE
from crestcast.functions.units import percent_of, percent_to_gpus
from crestcast.operators.distributions import binned_density
from crestcast.operators.intervals import split_by_day
from crestcast.operators.quantiles import values_at_ranks
from crestcast.operators.relations import explode_rows, sum_columns
from crestcast.operators.skew import row_multiplicity
from crestcast.runtime import materialize

RUN_PCTS = (25, 50, 75, 95, 99)

# 2**14 HyperLogLog registers give a standard error below 1%.
_LOG2_REGISTERS = 14


def run_quantiles(runs: DataFrame, pcts: Sequence[int] = RUN_PCTS) -> DataFrame:
    """Compute percentiles of run usage, reservation and duration for each pool.

    Spark's quantile sketch does not support weights, so this computes exact percentiles from value
    counts instead.
    """
    metrics = {
        "used_gpus": percent_to_gpus(col("gpu_wrk_util")),
        "reserved_gpus": percent_to_gpus(col("plan_gpu")),
        "seconds": col("end_time") - col("start_time"),
    }
    keys = ["gpu_type", "metric"]
    values = explode_rows(
        *({"metric": metric, "value": value} for metric, value in metrics.items())
    )
    weighted = runs.select("gpu_type", row_multiplicity(runs).alias("weight"), values)
    value_counts = materialize(
        weighted.groupBy(*keys, "value").agg(*sum_columns("weight"))
    )
    ranks = {f"p{pct}": ceil(col("total") * pct / 100) for pct in pcts}
    quantile_rows = (
        {"pct": pct, "n_runs": col("total"), "estimate": col(f"p{pct}")} for pct in pcts
    )
    return values_at_ranks(value_counts, keys, ranks).select(
        *keys, explode_rows(*quantile_rows)
    )


def active_counts(runs: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Count active runs, jobs, workers and machines per pool, by day and by week.

    Run counts are exact; the others are approximate distinct counts. Weeks start on Monday and are
    computed by merging the daily sketches, so the runs are scanned only once.
    """
    distinct_cols = {
        "n_jobs": "job_name",
        "n_workers": "worker_name",
        "n_machines": "machine",
    }
    day = col("local_day")
    copies = row_multiplicity(runs)
    is_first_of_week = (col("start_time") == col("began")) | (weekday(day) == 0)
    daily = (
        split_by_day(runs.withColumn("began", col("start_time")), zone)
        .groupBy("gpu_type", "local_day")
        .agg(
            F.sum(copies).alias("n_active"),
            F.sum(when(is_first_of_week, copies).otherwise(0)).alias("n_new"),
            *(
                hll_sketch_agg(name, _LOG2_REGISTERS).alias(n)
                for n, name in distinct_cols.items()
            ),
        )
    )
    week_start = date_sub(day, weekday(day))
    periods = explode_rows(
        {"grain": "day", "period_start": day, "n_runs": col("n_active")},
        {"grain": "week", "period_start": week_start, "n_runs": col("n_new")},
    )
    estimates = [hll_sketch_estimate(hll_union_agg(n)).alias(n) for n in distinct_cols]
    return (
        daily.select("gpu_type", *distinct_cols, periods)
        .groupBy("gpu_type", "grain", "period_start")
        .agg(*sum_columns("n_runs"), *estimates)
    )


def usage_density(runs: DataFrame) -> DataFrame:
    """Compute each pool's distribution of run usage as a percentage of the GPU reservation."""
    reserved = col("plan_gpu")
    used = col("gpu_wrk_util")
    active_runs = runs.filter((reserved > 0) & (used > 0))
    return binned_density(
        active_runs, ["gpu_type"], percent_of(used, reserved), clip=(0, 100)
    )

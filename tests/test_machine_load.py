"""Test that machine load is aggregated in one shuffle unless a skewed day would fill a task."""

import pytest
from pyspark.sql.functions import col

from crestcast.operators import intervals
from crestcast.plans import demand
from crestcast.plans.demand_sql import MACHINE_PEAK_LOAD
from tests.crowding import N_ROWS, skewed_column
from tests.support import (
    assert_tables_equal,
    executed_plans,
    run_sql,
    get_shuffles,
    write_tables,
)


@pytest.fixture
def odd_dir(tmp_path):
    # Synthetic runs covering edge cases.
    spans = [
        ("a", 1, 9),
        ("a", 8.25, 8.5),
        ("a", 9, 200_000.5),
        ("b", 2, 90_000),
        ("b", 5, 5),
    ]
    spans += [("b", None, 3), ("b", 1e300, 3), (None, 1, 9), ("unlisted", 1, 9)]
    task_key = {"job_name": "j", "task_name": "t"}
    instances = [
        {
            **task_key,
            "worker_name": str(i),
            "machine": machine,
            "start_time": start,
            "end_time": end,
        }
        for i, (machine, start, end) in enumerate(spans)
    ]
    return write_tables(
        tmp_path,
        trace_tasks=[{**task_key, "plan_gpu": 75}],
        trace_instances=[*instances, instances[0]],
        trace_sensors=[
            {"worker_name": str(i), "gpu_wrk_util": i or None} for i in range(9)
        ]
        * 2,
        trace_machines=[
            {"machine": name, "cap_gpu": 2} for name in ("a", "a", "b", "idle", None)
        ],
    )


@pytest.mark.parametrize("with_bursts, n_shuffles", [(set(), 1), ({"a"}, 4), (None, 3)])
def test_only_skewed_machines_require_three_shuffles(
    spark, as_if_large, monkeypatch, odd_dir, with_bursts, n_shuffles
):
    if with_bursts != set():
        monkeypatch.setattr(demand, "keys_with_bursts", lambda *_: with_bursts)
    with executed_plans(spark) as plans:
        load = demand.machine_peak_load(spark, odd_dir).toArrow()
    assert_tables_equal(load, run_sql(MACHINE_PEAK_LOAD, odd_dir))
    assert (
        sum("period_start" in shuffle for shuffle in get_shuffles(plans)) == n_shuffles
    )


@pytest.mark.parametrize("seconds_apart, found", [(1, {"busy"}), (1000, set())])
def test_burst_is_detected_only_when_runs_are_concentrated_in_one_day(
    spark, twelve_tasks, seconds_apart, found
):
    starts = spark.range(N_ROWS).select(
        skewed_column("busy", col("id").cast("string")).alias("machine"),
        (col("id") * seconds_apart).alias("start_time"),
    )
    assert intervals.keys_with_bursts(starts, "machine") == found

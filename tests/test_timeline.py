"""Hand-computed test cases that specify the semantics of the event sweep."""

import pytest

from crestcast.operators import events
from crestcast.plans import timeline
from crestcast.sources.tables import Tables
from tests.support import assert_tables_equal, from_epoch, rows, write_tables


def make_single_task_jobs(folder, *jobs):
    """Write trace tables from (gpu_type, submit_time, start_time, end_time, plan_gpu, gpu_util) tuples."""
    tables = {
        "trace_jobs": [],
        "trace_tasks": [],
        "trace_instances": [],
        "trace_sensors": [],
    }
    for i, (
        gpu_type,
        submit_time,
        start_time,
        end_time,
        plan_gpu,
        gpu_util,
    ) in enumerate(jobs):
        task = {"job_name": f"j{i}", "task_name": "t", "start_time": start_time}
        tables["trace_jobs"].append({"job_name": f"j{i}", "start_time": submit_time})
        tables["trace_tasks"].append(
            {**task, "plan_gpu": plan_gpu, "gpu_type": gpu_type}
        )
        tables["trace_instances"].append(
            {**task, "worker_name": f"w{i}", "end_time": end_time}
        )
        tables["trace_sensors"].append(
            {"worker_name": f"w{i}", "gpu_wrk_util": gpu_util}
        )
    return write_tables(folder, **tables)


def test_means_are_event_weighted_and_metrics_forward_fill_independently(
    spark, tmp_path
):
    data_dir = make_single_task_jobs(
        tmp_path,
        ("T4", 0, 300, 6000, 100, 50),
        ("T4", 600, 900, 2100, 200, 150),
        ("T4", 4000, None, None, 100, None),
    )
    assert rows(timeline.pool_grid(spark, data_dir).drop("gpu_type")) == [
        (from_epoch(0), 6, 1.25, 2.0, 2.0, 0.75, 0),
        (from_epoch(1800), 1, 0.5, 0.5, 1.0, 0.75, 0),
        (from_epoch(3600), 1, 0.5, 0.5, 1.0, 1.0, 0.25),
        (from_epoch(5400), 1, 0, 0, 0, 1.0, 0),
    ]


def test_start_event_sorts_before_end_event_at_same_timestamp(spark, tmp_path):
    data_dir = make_single_task_jobs(
        tmp_path, (None, 0, 0, 600, None, 100), (None, 0, 600, 1200, None, 100)
    )
    levels_df = timeline.pool_levels(spark, data_dir)
    assert rows(levels_df, "seq", "gpu_type", "kind", "gpu_util", "gpu_plan") == [
        (1, "MISC", "start", 1, None),
        (2, "MISC", "start", 2, None),
        (3, "MISC", "end", 1, None),
        (4, "MISC", "end", 0, None),
    ]


def test_forward_fill_does_not_cross_pools(spark, tmp_path):
    data_dir = make_single_task_jobs(
        tmp_path, ("P100", 0, 0, 600, 100, 100), ("V100", 0, 4000, 4600, 100, 100)
    )
    assert rows(
        timeline.pool_grid(spark, data_dir), "gpu_type", "bucket_start", "util_max"
    ) == [
        ("P100", from_epoch(0), 1),
        ("V100", from_epoch(0), 0),
        ("V100", from_epoch(1800), 0),
        ("V100", from_epoch(3600), 1),
    ]


def test_task_without_submit_time_emits_only_dequeue_event(spark, tmp_path):
    data_dir = make_single_task_jobs(tmp_path, ("T4", None, 60, None, 50, None))
    assert rows(timeline.pool_levels(spark, data_dir), "kind", "gpu_queue") == [
        ("dequeue", -0.5)
    ]


def test_gpu_util_is_exactly_zero_after_all_runs_end(spark, as_if_large, tmp_path):
    jobs = [("T4", None, n, 5000 - n, None, 0.1 * n + 1 / 3) for n in range(1, 60)]
    levels = rows(
        timeline.pool_levels(spark, make_single_task_jobs(tmp_path, *jobs)),
        "seq",
        "gpu_util",
    )
    assert levels[-1] == (118, 0.0)


def test_bucket_stats_are_independent_of_shuffle_partition_count(
    spark, configure, invented_dir
):
    expected = timeline.bucket_stats(spark, invented_dir).toArrow()
    configure({"spark.sql.shuffle.partitions": "37"})
    assert_tables_equal(timeline.bucket_stats(spark, invented_dir), expected)


def test_bucket_widths_must_be_multiples_of_smallest_width(spark, invented_dir):
    with pytest.raises(ValueError, match="multiple of 300"):
        events.multi_width_stats(
            timeline.build_event_timeline(Tables(spark, invented_dir)), [300, 1000], 0
        )

"""Tests for range partitioning in the event sweep.

Slices must preserve sort order for any sample, stay balanced under skew and be cheap to compute.
"""

import re
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, lit, when

from crestcast.operators import events, skew, slicing
from crestcast.operators.slicing import SLICE, RangePartitioner, ascending
from crestcast.plans import feature_build, timeline
from crestcast.plans.timeline_sql import BUCKET_STATS
from crestcast.sources.tables import Tables
from tests.crowding import max_key_share, make_keyed_trace
from tests.support import (
    assert_tables_equal,
    executed_plans,
    get_physical_plan,
    run_sql,
    sample_dir,
)

JOINED_KINDS = ("instances", "sensors", "tasks", "jobs")


@pytest.mark.parametrize(
    "sampled", [["time"], ["time", "name"], ["time", "name", "delta"]]
)
def test_slices_preserve_sort_order_with_nulls_and_special_values(
    spark, configure, sampled
):
    configure({"spark.sql.shuffle.partitions": "23"})
    times = [None, float("-inf"), -0.0, 0.0, 1e-300, 1.5, float("nan")]
    names = [None, "", '"', "\\", "a", "a ", "Z", "é", "￿", "🚀", "{x}\n"]
    data = [
        (time, name, delta)
        for time in times
        for name in names
        for delta in (None, -1, 2**60)
    ]
    df = spark.createDataFrame(data, "time double, name string, delta long").coalesce(1)
    sliced_df = RangePartitioner(df.select(sampled), df.columns).number(df)
    slice_ids = [
        row[SLICE] for row in sliced_df.orderBy(ascending(df.columns)).collect()
    ]
    assert all(previous <= current for previous, current in pairwise(slice_ids))
    assert 0 <= slice_ids[0] and slice_ids[-1] == 22 and len(set(slice_ids)) >= 5


def test_empty_sample_produces_single_slice(spark):
    df = spark.range(10)
    sliced_df = RangePartitioner(df.limit(0), ["id"]).number(df)
    assert {row[SLICE] for row in sliced_df.collect()} == {0}


def test_thousands_of_slices_use_codegen_and_stay_balanced(spark, configure):
    configure(
        {"spark.sql.shuffle.partitions": "3000", "spark.sql.codegen.fallback": "false"}
    )
    df = spark.range(300_000)
    sliced_df = RangePartitioner(df, ["id"]).number(df)
    assert not re.findall(r"(?m)^[ +-]*Project", get_physical_plan(sliced_df))
    assert max_key_share(sliced_df, SLICE) < 1.05 / 3000


def test_collected_sample_size_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(slicing, "_MOST_DRAWS", 500)
    assert len(RangePartitioner(spark.range(100_000), ["id"]).drawn) == 500


@pytest.mark.parametrize("job", [timeline.bucket_stats, timeline.pool_levels])
@pytest.mark.parametrize("plan", ["spark", "as_if_large"])
def test_joins_execute_once_and_events_stay_in_jvm(spark, request, job, plan):
    request.getfixturevalue(plan)
    with executed_plans(spark) as plans:
        job(spark, sample_dir("sf0.01")).write.format("noop").mode("append").save()
    assert sum("Join" in plan and "trace_instances" in plan for plan in plans) == 1
    assert not re.findall("rangepartitioning|Python|InArrow|InPandas", "".join(plans))


def test_large_trace_is_sampled_once_for_join_keys_and_event_times(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(events, "_MOST_ROW_BYTES", 16)
    data_dir = sample_dir("sf0.1")
    with executed_plans(spark) as plans:
        stats = timeline.bucket_stats(spark, data_dir).toArrow()
    for kind in JOINED_KINDS:
        assert sum(f"trace_{kind}" in plan for plan in plans) == 2
    assert_tables_equal(stats, run_sql(BUCKET_STATS, data_dir))


def make_skewed_traces(spark, folder, kind, *skewed_columns):
    """Write trace tables where a third of the ``kind`` rows share values in ``skewed_columns``."""
    for table_kind in JOINED_KINDS:
        df = make_keyed_trace(spark, f"trace_{table_kind}")
        is_hot = col("job_name").cast("long") % 3 == 0
        skewed_exprs = {
            name: when(is_hot, lit(1).cast(column_type)).otherwise(col(name))
            for name, column_type in df.dtypes
            if table_kind == kind and name in skewed_columns
        }
        df.withColumns(skewed_exprs).write.parquet(
            f"{folder}/trace_{table_kind}.parquet"
        )
    return Tables(spark, str(folder))


@pytest.mark.parametrize(
    "kind, columns, is_stored",
    [
        ("instances", ["start_time", "end_time", "job_name", "task_name"], False),
        (
            "instances",
            ["start_time", "end_time", "job_name", "task_name", "worker_name"],
            True,
        ),
        ("sensors", ["worker_name"], True),
        ("tasks", ["job_name"], True),
        ("jobs", ["job_name", "start_time"], True),
    ],
    ids=[
        "one second",
        "copies of a run",
        "one measured worker",
        "one job",
        "copies of a job",
    ],
)
def test_skewed_events_are_balanced_across_slices(
    spark, as_if_large, configure, tmp_path, kind, columns, is_stored
):
    # Duplicates are split by input partition, so read each small file in its own task.
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.files.maxPartitionBytes": "4m",
        }
    )
    sliced_df = timeline.build_event_timeline(
        make_skewed_traces(spark, tmp_path, kind, *columns), sliced=True
    )
    assert ("Join" not in get_physical_plan(sliced_df)) == is_stored
    assert max_key_share(sliced_df, SLICE) < 1.6 / 32


def count_submitted_jobs(spark):
    return spark._jsc.sc().dagScheduler().numTotalJobs()


def test_feature_build_job_count_is_bounded_and_trimming_adds_no_jobs(spark):
    n_jobs_before = count_submitted_jobs(spark)
    with executed_plans(spark) as plans:
        features_df = feature_build.feature_table(spark, sample_dir("sf0.01"))
        features_df.write.format("noop").mode("append").save()
    # One query each for capacity, sampling, the event sweep, the write and the read.
    assert len(plans) == 5
    assert count_submitted_jobs(spark) - n_jobs_before <= 15


def test_feature_build_job_count_is_bounded_with_shuffle_joins(spark, as_if_large):
    n_jobs_before = count_submitted_jobs(spark)
    features_df = feature_build.feature_table(spark, sample_dir("sf0.01"))
    features_df.write.format("noop").mode("append").save()
    assert count_submitted_jobs(spark) - n_jobs_before < 24


def test_single_aggregation_detects_skewed_keys_for_all_joins(spark, twelve_tasks):
    large_df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS a", "id % 2 AS b"
    )
    small_df = spark.range(9_000).selectExpr("if(id % 2 = 0, -1, id) AS a")
    detector = skew.SkewedKeyDetector()
    n_jobs_before = count_submitted_jobs(spark)
    large_sample = detector.sample(large_df, [["a"], ["a", "b"]])
    small_sample, empty_sample = (
        detector.sample(df, [["a"]]) for df in (small_df, small_df.limit(0))
    )
    assert count_submitted_jobs(spark) == n_jobs_before
    assert (
        small_sample.crowded_keys(["a"]) == [(-1,)]
        and empty_sample.crowded_keys(["a"]) == []
    )
    assert large_sample.crowded_keys(["a"]) == [(None,)]
    composite_keys = large_sample.crowded_keys(["a", "b"])
    # One Spark job per sample, plus two for the aggregation.
    assert count_submitted_jobs(spark) - n_jobs_before <= 5
    assert (
        set(composite_keys)
        == set(skew.crowded_keys(large_df, ["a", "b"]))
        == {(None, 0), (None, 1)}
    )

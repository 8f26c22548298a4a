"""Scalability tests for large clusters: partition balance, scan pruning and shared storage."""

import re
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, timestamp_seconds, when

from crestcast import runtime
from crestcast.operators import intervals, relations, runs, skew
from crestcast.operators.slicing import stored_in_slices
from crestcast.plans import demand, fleet, forecasting, timeline
from crestcast.runtime import get_checkpoint_root, build_key_filter
from crestcast.session import apply_defaults
from crestcast.sources import storage
from crestcast.sources.stored import KeyedTable
from crestcast.sources.tables import Tables
from crestcast.streaming import traces
from tests.crowding import (
    N_ROWS,
    skewed_column,
    assert_balanced_partitions,
    max_key_share,
    make_keyed_trace,
)
from tests.support import (
    add_file,
    assert_tables_equal,
    executed_plans,
    get_physical_plan,
    rows,
    sample_dir,
    get_shuffles,
    write_tables,
)


@pytest.mark.parametrize("are_copies", [False, True])
def test_skewed_timestamp_is_split_across_slices(spark, configure, are_copies):
    configure({"spark.sql.shuffle.partitions": "16"})
    events_df = spark.range(N_ROWS, numPartitions=16).select(
        skewed_column(5, col("id")).alias("time"),
        (skewed_column(0, col("id")) if are_copies else col("id")).alias("worker"),
    )
    assert (
        max_key_share(stored_in_slices(events_df, ["time", "worker"]), "slice_no")
        < 0.11
    )


def test_sum_overlapping_bounds_steps_per_period_by_period_seconds(spark):
    start = skewed_column(100, col("id") % 5000).cast("double")
    intervals_df = spark.range(N_ROWS).select(
        lit("T4").alias("key"),
        start.alias("start_time"),
        (start + 1 + col("id") % 700).alias("end_time"),
        lit(1).alias("amount"),
    )
    steps_df = intervals.sum_overlapping(
        intervals_df, ["key"], ["amount"], period_seconds=500
    )
    period_counts_df = steps_df.groupBy(floor(col("start_time") / 500)).count()
    assert period_counts_df.agg(F.max("count")).first()[0] <= 500


def test_sum_overlapping_balances_partitions_for_burst_with_subsecond_timestamps(
    spark, twelve_tasks
):
    start = col("id") / 128
    intervals_df = spark.range(N_ROWS).select(
        lit("T4").alias("key"),
        start.alias("start_time"),
        (start + 1).alias("end_time"),
        lit(1).alias("amount"),
    )
    steps_df = intervals.sum_overlapping(intervals_df, ["key"], ["amount"])
    assert_balanced_partitions(steps_df, N_ROWS + 127)
    merged_df = intervals.merge_steps(
        steps_df, ["key"], [F.max("amount").alias("amount")]
    )
    assert rows(merged_df) == [("T4", 0, (N_ROWS + 127) / 128, 128)]


def test_gpu_runs_balances_partitions_with_skewed_job(spark, twelve_tasks):
    instances, sensors, tasks = (
        make_keyed_trace(spark, f"trace_{kind}")
        for kind in ("instances", "sensors", "tasks")
    )
    is_hot = col("start_time") % 3 == 0
    skewed_exprs = {key: when(is_hot, "1").otherwise(col(key)) for key in runs.TASK_KEY}
    assert_balanced_partitions(
        runs.gpu_runs(instances.withColumns(skewed_exprs), sensors, tasks), N_ROWS
    )


@pytest.mark.parametrize("side, n_unmatched", [("tasks", 0), ("jobs", N_ROWS // 3 - 1)])
def test_left_join_balances_partitions_with_duplicates_on_either_side(
    spark, twelve_tasks, side, n_unmatched
):
    tables = (
        make_keyed_trace(spark, f"trace_{kind}", kind == side)
        for kind in ("tasks", "jobs")
    )
    assert_balanced_partitions(runs.queue_spans(*tables), N_ROWS + n_unmatched)


@pytest.mark.parametrize("side", ["instances", "sensors"])
def test_usage_join_balances_partitions_with_duplicate_workers(
    spark, twelve_tasks, side
):
    kinds = ("instances", "sensors")
    tables = (make_keyed_trace(spark, f"trace_{kind}", kind == side) for kind in kinds)
    assert_balanced_partitions(runs.join_instance_usage(*tables), N_ROWS)


@pytest.mark.parametrize(
    "side, n_unmatched", [("instances", 0), ("sensors", 0), ("tasks", N_ROWS // 3 - 1)]
)
def test_chained_joins_balance_partitions_with_duplicates(
    spark, twelve_tasks, side, n_unmatched
):
    kinds = ("instances", "sensors", "tasks")
    tables = (make_keyed_trace(spark, f"trace_{kind}", kind == side) for kind in kinds)
    assert_balanced_partitions(runs.gpu_runs(*tables), N_ROWS + n_unmatched)


@pytest.mark.parametrize("hot_file", [1, 22, 39])
def test_skewed_key_in_single_file_is_detected_and_salted(
    spark, twelve_tasks, configure, tmp_path, hot_file
):
    configure({"spark.sql.files.maxPartitionBytes": "4m"})
    for file_index in range(40):
        workers = [
            f"w{file_index}-{row}"
            for row in range(20_000 if file_index == hot_file else 1000)
        ]
        jobs = ["hot"] * len(workers) if file_index == hot_file else workers
        add_file(tmp_path, "runs", pa.table({"job_name": jobs, "worker_name": workers}))
    left_df = spark.read.parquet(f"{tmp_path}/runs.parquet")
    assert skew.crowded_keys(left_df, ["job_name"]) == [("hot",)]
    right_df = left_df.select("job_name").distinct()
    assert_balanced_partitions(
        skew.salted_join(
            left_df, right_df, ["job_name"], "inner", spread_by=["worker_name"]
        ),
        59_000,
    )


def test_skew_detection_returns_all_keys_above_threshold(spark, configure):
    configure({"spark.sql.shuffle.partitions": "400"})
    keys_df = spark.range(1_500_000).select((col("id") % 150).alias("key"))
    assert len(skew.crowded_keys(keys_df, ["key"])) == 150


def test_key_skewed_on_both_sides_is_logged_before_join_executes(
    spark, twelve_tasks, caplog
):
    runs.queue_spans(
        *(make_keyed_trace(spark, f"trace_{kind}", True) for kind in ("tasks", "jobs"))
    )
    assert "{'job_name': '1'} is crowded on both sides" in caplog.text


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(
    spark, as_if_large, invented_dir, monkeypatch, how
):
    def select_every_other_key(df, keys):
        return df.select(keys).distinct().collect()[::2]

    monkeypatch.setattr(skew, "crowded_keys", select_every_other_key)
    tables = Tables(spark, invented_dir)
    left_df = tables["trace_instances"]
    right_df = tables["trace_tasks"].select(*runs.TASK_KEY, "plan_gpu")
    salted_df = skew.salted_join(
        left_df, right_df, runs.TASK_KEY, how, spread_by=["worker_name"]
    )
    expected_df = left_df.join(right_df, runs.TASK_KEY, how)
    assert salted_df.columns == [*expected_df.columns, "salt"]
    assert_tables_equal(salted_df.drop("salt"), expected_df)


def make_job_with_duplicates(folder, n_workers, n_copies):
    """Write trace tables for one job with duplicate job and task rows.

    Each worker reserves one GPU at 50% utilization.
    """
    task = {"job_name": "job", "task_name": "task"}
    workers = [{**task, "worker_name": f"w{i}"} for i in range(n_workers)]
    return write_tables(
        folder,
        trace_jobs=[{"job_name": "job", "start_time": 0}] * n_copies,
        trace_tasks=[{**task, "start_time": 10, "plan_gpu": 100, "gpu_type": "T4"}]
        * n_copies,
        trace_instances=[
            {**worker, "start_time": 10, "end_time": 2000} for worker in workers
        ],
        trace_sensors=[{**worker, "gpu_wrk_util": 50} for worker in workers],
    )


@pytest.fixture(params=["broadcast", "salted", "overlooked"])
def any_join_plan(request, monkeypatch):
    if request.param != "broadcast":
        request.getfixturevalue("as_if_large")
    if request.param == "overlooked":
        for target in (skew, skew.KeptSample):
            monkeypatch.setattr(target, "crowded_keys", lambda *args: [])


def test_run_quantiles_weight_duplicates_without_join_explosion(
    spark, any_join_plan, tmp_path
):
    quantiles_df = demand.approx_run_quantiles(
        spark, make_job_with_duplicates(tmp_path, N_ROWS, N_ROWS)
    )
    assert set(rows(quantiles_df, "metric", "n_runs", "estimate")) == {
        ("used_gpus", N_ROWS**2, 0.5),
        ("reserved_gpus", N_ROWS**2, 1),
        ("seconds", N_ROWS**2, 1990),
    }


def test_pool_grid_counts_duplicates_without_join_explosion(
    spark, any_join_plan, tmp_path
):
    data_dir = make_job_with_duplicates(tmp_path, N_ROWS, N_ROWS)
    n_pairs = N_ROWS**2
    assert rows(
        timeline.pool_grid(spark, data_dir), "n_events", "util_max", "plan_mean"
    ) == [
        pytest.approx((n_pairs, (n_pairs - 1) / 2, (n_pairs - 1) / 2), rel=1e-11),
        pytest.approx((3 * n_pairs, n_pairs / 2, (n_pairs + 1) / 2), rel=1e-11),
    ]


def test_scans_use_column_pruning_and_predicate_pushdown(spark):
    data_dir = sample_dir("sf0.001")

    def get_read_schemas(df):
        return set(re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df)))

    assert "worker_name:string,gpu_wrk_util:double" in get_read_schemas(
        timeline.pool_grid(spark, data_dir)
    )
    assert "machine" not in " ".join(
        get_read_schemas(demand.time_weighted_usage(spark, data_dir))
    )
    assert get_read_schemas(fleet.usage_by_gpu_type(spark, data_dir)) == {
        "cluster_id:bigint,gpu_type:string,bucket_start:timestamp,util_mean:double"
    }
    assert "GreaterThan(plan_gpu,0.0)" in get_physical_plan(
        timeline.task_queue_spans(spark, data_dir)
    )


def n_shuffles(df):
    return len(re.findall(r"^\(\d+\) Exchange", get_physical_plan(df), re.MULTILINE))


@pytest.mark.parametrize("job", [timeline.bucket_stats, timeline.pool_levels])
def test_events_are_shuffled_once(spark, job):
    with executed_plans(spark) as plans:
        job(spark, sample_dir("sf0.001")).write.format("noop").mode("append").save()
    assert sum("event_time" in shuffle for shuffle in get_shuffles(plans)) == 1


@pytest.mark.parametrize("job", [fleet.saturation_box, fleet.underuse_spells])
def test_series_reports_shuffle_only_grid_and_machines(spark, as_if_large, job):
    data_dir = sample_dir("sf0.001")
    assert (
        n_shuffles(job(spark, data_dir))
        == n_shuffles(fleet.fleet_grid(spark, data_dir)) + 1
    )


@pytest.mark.parametrize(
    "job",
    [
        forecasting.standardized_features,
        forecasting.linear_quantile_fit,
        forecasting.boosted_quantile_forecast,
    ],
)
def test_model_features_are_shuffled_once(spark, as_if_large, monkeypatch, job):
    # With too many clusters to broadcast their steady-state windows, each join side adds a shuffle.
    assert n_shuffles(job(spark, sample_dir("sf0.001"))) == 1 + 2
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 10_000)
    assert n_shuffles(job(spark, sample_dir("sf0.001"))) == 1


def test_top_n_per_key_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).withColumn("key", col("id") % 2)
    assert "5, Partial" in get_physical_plan(
        relations.top_n_per_key(df, ["key"], ["id"], 5, "rank")
    )


@pytest.mark.parametrize("limit, is_broadcast", [(10_000, True), (10, False)])
def test_key_filter_broadcasts_only_below_size_threshold(
    spark, as_if_large, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", limit)
    filtered_df = build_key_filter(spark.range(97, 103), ["id"])(spark.range(100))
    assert ("BroadcastHashJoin" in get_physical_plan(filtered_df)) == is_broadcast
    assert rows(filtered_df) == [(97,), (98,), (99,)]


def test_keyed_table_lookup_pushes_down_time_range(spark, tmp_path):
    # Half-hour buckets around the end of DST, when the session time zone repeats an hour.
    history_df = spark.range(1_762_050_600, 1_762_065_000, 1800).select(
        timestamp_seconds("id").alias("bucket_start")
    )
    table = KeyedTable(spark, str(tmp_path), history_df.schema, ["bucket_start"])
    table.write(history_df, "history")
    for first, last in pairwise(rows(history_df)):
        result_df = table.read(
            keys_of=history_df.filter(col("bucket_start").isin(*first, *last))
        )
        assert "GreaterThanOrEqual(bucket_start" in get_physical_plan(result_df)
        assert rows(result_df) == [first, last]
    assert rows(table.read(keys_of=history_df.limit(0))) == []


def test_apply_defaults_preserves_user_config(spark, configure):
    config_key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    configure({config_key: "9"})
    assert apply_defaults(spark).conf.get(config_key) == "9"


def test_job_preserves_external_session_config(spark):
    external_session = spark.newSession()
    external_session.conf.unset("spark.sql.shuffle.partitions")
    original_config = external_session.conf.getAll
    traces.stream_queue_depth(external_session, sample_dir("sf0.001"))
    assert external_session.conf.getAll == original_config


def test_shuffle_partitions_scale_with_largest_table_unless_configured(
    spark, monkeypatch
):
    monkeypatch.setattr(runtime, "INPUT_BYTES_PER_TASK", 1000)
    data_dir = sample_dir("sf0.001")
    default_session = apply_defaults(spark.newSession())
    default_session.conf.unset("spark.sql.shuffle.partitions")
    for session in (spark, default_session):
        instances, _ = (
            Tables(session, data_dir)[t] for t in ("trace_instances", "gpu_prices")
        )
    expected_partitions = (
        Path(data_dir, "trace_instances.parquet").stat().st_size // 1000
    )
    assert (
        runtime.get_parallelism(spark),
        runtime.get_parallelism(default_session),
    ) == (4, expected_partitions)
    assert f", {expected_partitions}), ENSURE_REQUIREMENTS" in get_physical_plan(
        instances.groupBy("machine").count()
    )


def fake_cluster_session(settings):
    """Return a stub SparkSession for a YARN cluster with no checkpoint directory set yet."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_requires_shared_checkpoint_dir():
    configured_session = fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert storage.resolve_output_folder(configured_session, None).startswith(
        "hdfs:///shared/"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(fake_cluster_session({}))

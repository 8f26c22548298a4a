import pytest
from pyspark.sql.functions import col, lit, pmod, raise_error, xxhash64

from crestcast.operators import events
from crestcast.plans import incremental, timeline
from crestcast.plans.incremental_sql import (
    CURRENT_FORECAST_UPSERT,
    MERGE_INSTANCE_DELIVERY,
)
from crestcast.plans.timeline_sql import POOL_GRID
from crestcast.schemas import LONG, TABLE_SCHEMAS, STRING, build_schema
from crestcast.sources import stored
from crestcast.sources.tables import Tables
from tests.support import (
    MONDAY,
    SPARK_ERRORS,
    Stopped,
    assert_tables_equal,
    get_file_mtimes,
    get_physical_plan,
    rows,
    run_sql,
    stop_at,
    write_tables,
)

SCHEMA = build_schema(key=STRING, value=LONG)


@pytest.fixture
def table(spark, tmp_path):
    return stored.KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["key"])


@pytest.fixture
def batch(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), SCHEMA)


def test_write_replaces_all_rows_for_matching_keys(table, batch):
    assert rows(table.read()) == []
    table.write(batch(("a", 1), ("a", 2), ("b", 3), ("c", 4)), "first")
    table.write(batch(("a", 5), ("b", 6)), "second")
    table.write(batch(("b", 7), ("b", 8), ("d", 9)), "third")
    assert rows(table.read()) == [("a", 5), ("b", 7), ("b", 8), ("c", 4), ("d", 9)]
    assert rows(table.read(keys_of=batch(("a", 0), ("a", 0), ("z", 0)))) == [("a", 5)]


def test_write_is_idempotent_per_batch_label(table, batch):
    table.write(batch(("a", 1)), "first")
    table.write(batch(("a", 2)), "second")
    table.write(batch(("a", 1)), "first")
    assert rows(table.read()) == [("a", 2)]


def test_failed_or_uncommitted_write_is_ignored_and_can_be_retried(
    table, batch, tmp_path
):
    table.write(batch(("a", 1)), "first")
    with pytest.raises(SPARK_ERRORS):
        table.write(
            batch(("a", 2)).withColumn("value", raise_error("lost").cast(LONG)),
            "second",
        )
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    batch(("a", 2)).write.options(**no_success_marker).parquet(
        f"{table.path}/00000003-second"
    )
    assert (rows(table.read()), table.has("second")) == ([("a", 1)], False)
    table.write(batch(("a", 3)), "second")
    assert rows(table.read()) == [("a", 3)]


def test_snapshots_limit_files_read_and_preserve_batch_labels(
    table, batch, monkeypatch
):
    monkeypatch.setattr(stored, "BATCHES_PER_SNAPSHOT", 2)
    for batch_id in (0, 1, 2, 3, 0):
        table.write(
            batch(("shared", batch_id), (f"own{batch_id}", batch_id)), f"b{batch_id}"
        )
    assert rows(table.read()) == [*((f"own{n}", n) for n in range(4)), ("shared", 3)]
    folders = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert folders == {"00000004-snapshot", "00000005-b3"}


@pytest.mark.parametrize("label", ["", "../up", "a*", "snapshot"])
def test_write_rejects_invalid_batch_labels(table, batch, label):
    with pytest.raises(ValueError, match="cannot name a batch"):
        table.write(batch(("a", 1)), label)


def test_interrupted_merge_leaves_table_unchanged_and_resumes(
    spark, invented_dir, tmp_path
):
    output_dir = str(tmp_path)
    with stop_at("instances", "delivery"), pytest.raises(Stopped):
        incremental.merge_instance_delivery(spark, invented_dir, output_dir)
    table = incremental.InstanceTable(spark, output_dir)
    assert rows(table.rows.read().select("delivery").distinct()) == [(None,)]

    expected = run_sql(MERGE_INSTANCE_DELIVERY, invented_dir)
    assert_tables_equal(
        incremental.merge_instance_delivery(spark, invented_dir, output_dir), expected
    )
    mtimes_before = get_file_mtimes(tmp_path)
    assert_tables_equal(
        incremental.merge_instance_delivery(spark, invented_dir, output_dir), expected
    )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_merge_upserts_full_rows_and_quarantines_invalid_lines(spark, tmp_path):
    def merge_delivery(label, *line_texts):
        lines = [
            (line_id, "instances", text) for line_id, text in enumerate(line_texts)
        ]
        table.merge(spark.createDataFrame(lines, TABLE_SCHEMAS["landed_lines"]), label)
        return rows(table.read(label), "worker_name", "end_time", "machine", "outcome")

    table = incremental.InstanceTable(spark, str(tmp_path))
    running_rows = [
        ("j", "t", "n", name, "i", "running", 1.0, None, "m") for name in ("w1", None)
    ]
    table.start(spark.createDataFrame(running_rows, TABLE_SCHEMAS["trace_instances"]))
    # Synthetic delivery lines; the last two are invalid.
    first_lines = ["j,t,n,w2,i,ok,1,9,m", "j,t,n,w2,i,ok,1,5,m", "j,t,n,NA,i,,,,", "x"]
    assert merge_delivery("monday", *first_lines) == [
        ("w1", None, "m", "kept"),
        ("w2", 5, "m", "inserted"),
    ]
    assert merge_delivery("tuesday", "j,t,n,w1,i,ok,1,7,") == [
        ("w1", 7, None, "updated"),
        ("w2", 5, "m", "kept"),
    ]
    assert rows(table.set_aside.read()) == [
        (2, "j,t,n,NA,i,,,,", "no_worker_name"),
        (3, "x", "field_count"),
        (None, "j,t,n,,i,running,1.0,,m", "no_worker_name"),
    ]


def test_incremental_grid_matches_full_recompute_after_retries(
    spark, as_if_large, invented_dir, tmp_path
):
    events_df = timeline.build_event_timeline(Tables(spark, invented_dir))
    batch_id_col = pmod(xxhash64("job_name", "worker_name"), lit(3))
    table = incremental.PoolGridTable(spark, str(tmp_path))
    for batch_id, failing_table in enumerate(
        ["pool_events", "bucket_summaries", "pool_grid"]
    ):
        batch_df = events_df.filter(batch_id_col == batch_id)
        with stop_at(failing_table), pytest.raises(Stopped):
            table.apply(batch_df, f"load{batch_id}")
        table.apply(batch_df, f"load{batch_id}")
    mtimes_before = get_file_mtimes(tmp_path)
    table.apply(events_df.filter(batch_id_col == 1), "load1")
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert_tables_equal(table.read(), run_sql(POOL_GRID, invented_dir))


def test_grid_refresh_handles_added_and_deleted_input_rows(
    spark, invented, invented_dir, tmp_path
):
    early_rows = [
        row
        for row in invented["trace_instances"]
        if (row["end_time"] or 0) < MONDAY + 3e5
    ]
    subset = {
        **invented,
        "trace_instances": early_rows,
        "trace_tasks": invented["trace_tasks"][::9],
    }
    subset_dir = write_tables(tmp_path / "part", **subset)
    output_dir = tmp_path / "out"
    with stop_at("pool_grid", "recent"), pytest.raises(Stopped):
        incremental.incremental_grid_refresh(spark, subset_dir, str(output_dir))
    for data_dir in (invented_dir, subset_dir):
        refreshed_df = incremental.incremental_grid_refresh(
            spark, data_dir, str(output_dir)
        )
        assert_tables_equal(refreshed_df, run_sql(POOL_GRID, data_dir))
    mtimes_before = get_file_mtimes(output_dir)
    incremental.incremental_grid_refresh(spark, subset_dir, str(output_dir))
    assert get_file_mtimes(output_dir) == mtimes_before


def test_partitioned_log_compacts_batches_and_prunes_partitions(spark, batch, tmp_path):
    log = stored.PartitionedLog(spark, str(tmp_path), SCHEMA, col("value") % 2)
    for batch_id in (0, 1, 2, 3, 4, 5, 0):
        log.write(batch(("a", batch_id)), f"b{batch_id}")
    assert log.labels() == [f"b{batch_id}" for batch_id in range(6)]
    assert len({path.split("/")[-3] for path in log.read().inputFiles()}) == 3
    odd_df = log.read(partitions_of=batch(("z", 9)), before="b5")
    assert rows(odd_df) == [
        ("a", 1),
        ("a", 3),
    ] and "PartitionFilters" in get_physical_plan(odd_df)


def test_small_batch_lookup_skips_most_log_rows(spark, batch, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "ROWS_PER_GROUP", 200)
    log = stored.PartitionedLog(
        spark, str(tmp_path), SCHEMA, pmod(xxhash64("key"), 4), "key"
    )
    log.write(
        spark.range(200_000).selectExpr("concat('w', id) AS key", "id AS value"),
        "history",
    )
    lookup_rows = [(f"w{i}", i) for i in range(7, 200_000, 2500)]
    result_df = log.read(partitions_of=batch(*lookup_rows))
    assert sorted(result_df.collect()) == sorted(lookup_rows)
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 200_000 / 10


def test_late_arriving_run_rewrites_only_affected_buckets(
    spark, invented_dir, tmp_path
):
    tables = Tables(spark, invented_dir)
    table = incremental.PoolGridTable(spark, str(tmp_path))
    table.apply(timeline.build_event_timeline(tables), "history")
    overrides = {
        "gpu_type": "V100",
        "start_time": MONDAY + 4e5,
        "end_time": MONDAY + 4.2e5,
    }
    late_run_df = (
        timeline.build_gpu_runs(tables)
        .limit(1)
        .withColumns({k: lit(v) for k, v in overrides.items()})
    )
    table.apply(
        events.event_timeline(late_run_df, timeline.build_queue_spans(tables).limit(0)),
        "late",
    )
    assert table.summaries.batch("late").count() == 2
    assert 2 <= table.grid.batch("late").count() < table.read().count() / 50


def test_current_forecast_upsert_is_independent_of_batching(
    spark, invented_dir, tmp_path
):
    expected = run_sql(CURRENT_FORECAST_UPSERT, invented_dir)
    log_df = Tables(spark, invented_dir)["forecast_log"]
    incremental.ForecastTable(spark, str(tmp_path)).apply(
        log_df.filter("forecast_id > 3000"), "ahead"
    )
    replayed_df = incremental.current_forecast_upsert(
        spark, invented_dir, str(tmp_path), n_batches=3
    )
    assert_tables_equal(replayed_df, expected)

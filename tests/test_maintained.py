"""Test incremental refresh of materialized joins. All delivered lines are synthetic."""

import random
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from crestcast.operators import features, runs
from crestcast.plans import maintained, timeline
from crestcast.plans.incremental import PoolGridTable, TraceStore
from crestcast.plans.maintained import RunTable, SpanTable, refresh_grid
from crestcast.plans.maintained_sql import DELIVERY_RUN_CHANGES
from crestcast.schemas import TABLE_SCHEMAS, TRACE_SCHEMAS
from crestcast.sources import stored as stored_tables
from crestcast.sources.tables import Tables
from tests.support import (
    MONDAY,
    Stopped,
    assert_tables_equal,
    executed_plans,
    get_file_mtimes,
    rows,
    run_sql,
    stop_at,
    write_tables,
)


def delivery(spark, *records):
    """Build a DataFrame of raw CSV lines from (kind, {column: value}) records."""
    lines = [
        (
            line_id,
            kind,
            ",".join(str(values.get(name) or "") for name in TRACE_SCHEMAS[kind].names),
        )
        for line_id, (kind, values) in enumerate(records)
    ]
    return spark.createDataFrame(lines, TABLE_SCHEMAS["landed_lines"]).coalesce(1)


def init_traces(spark, folder, data_dir, kinds=RunTable.KINDS):
    traces = TraceStore(spark, f"{folder}/traces", kinds)
    traces.start(Tables(spark, data_dir))
    return traces


def test_refresh_inserts_completes_updates_and_deletes_runs(spark, tmp_path):
    def make_instance(worker, task="t", end_time=9):
        task = {"job_name": "j", "task_name": task}
        return {**task, "worker_name": worker, "start_time": 1, "end_time": end_time}

    def make_sensor(worker, usage):
        return {"worker_name": worker, "gpu_wrk_util": usage}

    def make_task(name, plan_gpu):
        return {"job_name": "j", "task_name": name, "plan_gpu": plan_gpu}

    data_dir = write_tables(
        tmp_path / "data",
        trace_tasks=[make_task("t", 100), make_task("gone", 100)],
        trace_instances=[
            *map(make_instance, ["same", "twice", "twice", "remeasured", "untouched"]),
            make_instance("open", end_time=None),
            make_instance("idle", "gone"),
        ],
        trace_sensors=[
            *(
                make_sensor(name, 10)
                for name in ("same", "twice", "remeasured", "untouched", "open")
            ),
            make_sensor("idle", 0),
        ],
    )
    traces = init_traces(spark, tmp_path, data_dir)
    run_table = RunTable(traces, str(tmp_path))
    run_table.refresh()
    records = [
        ("instances", make_instance(name))
        for name in ("same", "twice", "open", "new", None)
    ]
    records += [
        ("sensors", make_sensor("new", 5)),
        ("sensors", make_sensor("remeasured", 70)),
    ]
    traces.merge(delivery(spark, *records, ("tasks", make_task("gone", None))))
    with patch.object(runs, "gpu_runs", wraps=runs.gpu_runs) as gpu_runs_spy:
        run_table.refresh()

    assert rows(
        run_table.net_change(), "worker_name", "gpu_wrk_util", "n_before", "n_after"
    ) == [
        ("idle", 0, 1, 0),
        ("new", 5, 0, 1),
        ("open", 10, 0, 1),
        ("remeasured", 70, 0, 1),
        ("remeasured", 10, 1, 0),
        ("twice", 10, 2, 1),
    ]
    assert ("untouched",) not in rows(gpu_runs_spy.call_args.args[0], "worker_name")
    assert rows(traces.set_aside.read(), "line_id", "reason") == [(4, "no_key")]


@pytest.mark.parametrize("batches_per_snapshot", [16, 1])
def test_refresh_scans_each_stored_table_once(
    spark, as_if_large, monkeypatch, tmp_path, batches_per_snapshot
):
    monkeypatch.setattr(stored_tables, "BATCHES_PER_SNAPSHOT", batches_per_snapshot)
    task_key = {"job_name": "j", "task_name": "t"}
    run = {**task_key, "start_time": 1, "end_time": 9}
    workers = ["twice", "twice", "same", "untouched", None]
    data_dir = write_tables(
        tmp_path / "data",
        trace_tasks=[{**task_key, "plan_gpu": 100}],
        trace_instances=[{**run, "worker_name": name} for name in workers],
        trace_sensors=[{"worker_name": name, "gpu_wrk_util": 10} for name in workers],
    )
    traces = init_traces(spark, tmp_path, data_dir)
    run_table = RunTable(traces, str(tmp_path))
    run_table.refresh()
    usage_by_worker = {"twice": 70, "same": 10, None: 5}
    records = [
        ("sensors", {"worker_name": w, "gpu_wrk_util": u})
        for w, u in usage_by_worker.items()
    ]
    traces.merge(delivery(spark, *records))
    with executed_plans(spark) as plans:
        run_table.refresh()
        changes = rows(
            run_table.net_change(), "worker_name", "gpu_wrk_util", "n_before", "n_after"
        )

    assert changes == [("twice", 70, 0, 2), ("twice", 10, 4, 0)]
    assert rows(run_table.read(), "worker_name") == [
        ("same",),
        ("twice",),
        ("twice",),
        ("untouched",),
    ]
    assert set(rows(run_table.rows.after(1), "worker_name")) == {("twice",)}
    if batches_per_snapshot > 1:
        for table in ("trace_sensors", "trace_tasks", "gpu_runs"):
            assert sum(f"/{table}/00000001-" in plan for plan in plans) == 1, table


def test_incremental_refresh_matches_full_rebuild(
    spark, invented, invented_dir, tmp_path
):
    rng = random.Random(0)
    output_dir = str(tmp_path)
    kinds = (*RunTable.KINDS, "jobs")
    traces = init_traces(spark, output_dir, invented_dir, kinds)
    refresh_grid(traces, output_dir)

    def make_random_update(kind):
        """Build an update record from one random row's key and another row's values."""
        key_row, value_row = rng.sample(invented[f"trace_{kind}"], 2)
        return kind, {
            **value_row,
            **{key: key_row.get(key) for key in traces.table(kind).keys},
        }

    for failing_table in ("gpu_runs", "pool_grid"):
        traces.merge(
            delivery(
                spark, *(make_random_update(kind) for kind in kinds for _ in range(15))
            )
        )
        with stop_at(failing_table), pytest.raises(Stopped):
            refresh_grid(traces, output_dir)
    grid = refresh_grid(traces, output_dir)
    assert_tables_equal(grid, features.pool_grid(timeline.build_bucket_stats(traces)))
    assert_tables_equal(
        RunTable(traces, output_dir).read(), timeline.build_gpu_runs(traces)
    )
    assert_tables_equal(
        SpanTable(traces, output_dir).read(), timeline.build_queue_spans(traces)
    )

    run = {
        "worker_name": "late",
        "start_time": MONDAY + 4e5,
        "end_time": MONDAY + 4.2e5,
    }
    traces.merge(
        delivery(spark, ("instances", run), ("sensors", {**run, "gpu_wrk_util": 50}))
    )
    refresh_grid(traces, output_dir)
    summaries = PoolGridTable(spark, output_dir).summaries
    assert summaries.batch(summaries.labels()[-1]).count() == 2


def test_run_changes_are_independent_of_batching_and_interruptions(
    spark, invented_dir, tmp_path
):
    def run():
        return maintained.delivery_run_changes(
            spark, invented_dir, str(tmp_path), n_batches=3
        )

    for injected_failure in (
        stop_at("trace_sensors", "delivery"),
        stop_at("gpu_runs_changes", "", True),
    ):
        with injected_failure, pytest.raises(Stopped):
            run()
    expected = run_sql(DELIVERY_RUN_CHANGES, invented_dir)
    changes = run()
    assert changes.filter(col("n_before") > col("n_after")).count() > 0
    assert_tables_equal(changes, expected)
    mtimes_before = get_file_mtimes(tmp_path)
    assert_tables_equal(run(), expected)
    assert get_file_mtimes(tmp_path) == mtimes_before

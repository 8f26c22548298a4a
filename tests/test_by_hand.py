"""Test reports against hand-computed results, covering ties, day boundaries and equal values."""

from datetime import date

import pytest
from pytest import approx

from crestcast.catalog import JOBS
from crestcast.models import evaluation
from crestcast.operators.features import LABEL
from crestcast.sources.tables import build_price_table
from tests.support import MONDAY, bucket, rows, write_tables

DAY_ONE = date(2025, 3, 3)
DAY_TWO = date(2025, 3, 4)
PRICES = [{"gpu_type": "T4", "unit_price": 2}]


def hour_to_epoch(hour):
    return None if hour is None else MONDAY + 3600 * hour


def traces(folder, jobs, workers, machines):
    """Write trace tables to ``folder`` and return its path.

    Jobs are (job, user, submitted, started, plan_gpu) tuples and workers are
    (worker, start, end, usage) tuples. Times are in hours since ``MONDAY``.
    """

    def make_task_key(job):
        return {"job_name": job, "task_name": "main"}

    return write_tables(
        folder,
        trace_jobs=[
            {"job_name": j, "user_name": u, "start_time": hour_to_epoch(t)}
            for j, u, t, _, _ in jobs
        ],
        trace_tasks=[
            {
                **make_task_key(job),
                "start_time": hour_to_epoch(started),
                "plan_gpu": plan_gpu,
                "gpu_type": "T4",
            }
            for job, _, _, started, plan_gpu in jobs
        ],
        trace_instances=[
            {**make_task_key(name[0]), "worker_name": name, "machine": "m1"}
            | {"start_time": hour_to_epoch(start), "end_time": hour_to_epoch(end)}
            for name, start, end, _ in workers
        ],
        trace_sensors=[
            {"worker_name": w[0], "gpu_wrk_util": w[3]}
            for w in workers
            if w[3] is not None
        ],
        trace_machines=[
            {"machine": m, "gpu_type": "T4", "cap_gpu": gpus} for m, gpus in machines
        ],
        gpu_prices=PRICES,
    )


@pytest.fixture(scope="module")
def one_night(tmp_path_factory):
    """Write a trace that spans midnight.

    Hourly from hour 22, reserved GPUs are 1, 2, 2, 4, 2 and used GPUs are 0.5, 1, 1, 2, 0.
    """
    jobs = [
        ("a", "ann", 20, 22, 100),
        ("b", "bob", 21, 23, 100),
        ("c", "bob", 21, None, 200),
        ("d", "ann", 22, 25, 200),
    ]
    counted = [
        ("a1", 22, 25, 50),
        ("b1", 23, 26, 50),
        ("b2", 25, 26, 150),
        ("d1", 25, 27, 0),
    ]
    uncounted = [("a2", 22, 24, None), ("a3", 22, None, 10), ("c1", None, None, None)]
    return traces(
        tmp_path_factory.mktemp("night"),
        jobs,
        counted + uncounted,
        [("m1", 2), ("m2", 0)],
    )


NIGHT_REPORTS = {
    "backlog_at_submission": (
        "job_name tasks_ahead gpus_ahead wait_seconds",
        [("a", 0, 0, 7200), ("b", 1, 1, 7200), ("c", 1, 1, None), ("d", 2, 3, 10800)],
    ),
    "daily_peak_contributors": (
        "local_day job_rank job_name job_used peak_time",
        [
            (DAY_ONE, 1, "a", 0.5, hour_to_epoch(23)),
            (DAY_ONE, 2, "b", 0.5, hour_to_epoch(23)),
            (DAY_TWO, 1, "b", 2, hour_to_epoch(25)),
        ],
    ),
    "overcommit_episodes": (
        "from_time to_time peak_reserved excess_gpu_hours",
        [(hour_to_epoch(25), hour_to_epoch(26), 4, 2)],
    ),
    "machine_peak_load": (
        "machine n_runs peak_reserved peak_used busy_seconds overbooked_seconds",
        [("m1", 4, 4, 2, 18000, 3600), ("m2", 0, 0, 0, 0, 0)],
    ),
    "user_peak_demand": (
        "user_name n_runs peak_reserved peak_time used_at_peak",
        [("ann", 2, 2, hour_to_epoch(25), 0), ("bob", 2, 2, hour_to_epoch(25), 2)],
    ),
    "load_duration_curve": (
        "time_pct used_gpus reserved_gpus",
        [(50, 1, 2), (75, 1, 2), (90, 2, 4), (95, 2, 4), (99, 2, 4), (100, 2, 4)],
    ),
    "daily_gpu_hours": (
        "job_name local_day n_runs reserved_gpu_hours used_gpu_hours",
        [
            ("a", DAY_ONE, 1, 2, 1),
            ("a", DAY_TWO, 1, 1, 0.5),
            ("b", DAY_ONE, 1, 1, 0.5),
            ("b", DAY_TWO, 2, 3, 2.5),
            ("d", DAY_TWO, 1, 4, 0),
        ],
    ),
    "user_waste_cost": (
        "user_name reserved_gpu_hours used_gpu_hours wasted_gpu_hours waste_cost",
        [("ann", 7, 1.5, 5.5, 22), ("bob", 4, 3, 1.5, 6)],
    ),
    "top_wasteful_jobs": (
        "job_rank job_name wasted_gpu_hours share_pct",
        [
            (1, "d", 4, approx(400 / 7)),
            (2, "a", 1.5, approx(150 / 7)),
            (3, "b", 1.5, approx(150 / 7)),
        ],
    ),
    "uncounted_reservations": (
        "fate n_instances reserved_gpus reserved_gpu_hours",
        [
            ("counted", 4, 5, 11),
            ("not_ended", 1, 1, None),
            ("not_started", 1, 2, None),
            ("unmeasured", 1, 1, 2),
        ],
    ),
    "request_rightsizing": (
        "user_name n_train n_test suggested_gpu cost_before cost_after",
        [("bob", 1, 1, 50, 38, 76)],
    ),
}


@pytest.mark.parametrize("name", NIGHT_REPORTS)
def test_overnight_reports_match_expected(spark, one_night, name):
    columns, expected = NIGHT_REPORTS[name]
    assert rows(JOBS[name](spark, one_night), *columns.split()) == expected


@pytest.mark.parametrize("plan, is_over", [(28.57142855, False), (28.57142858, True)])
def test_fractional_gpu_sums_stay_precise_near_capacity(spark, tmp_path, plan, is_over):
    workers = [(f"a{i}", 1, 2 + i, plan) for i in range(7)]
    data_dir = traces(tmp_path, [("a", "ann", 0, 1, plan)], workers, [("m1", 2)])
    assert JOBS["overcommit_episodes"](spark, data_dir).count() == is_over
    load = JOBS["machine_peak_load"](spark, data_dir).first()
    assert load.overbooked_seconds == 3600 * is_over
    assert load.peak_reserved == approx(7 * plan / 100, rel=1e-15, abs=0)
    assert rows(JOBS["pool_levels"](spark, data_dir), "seq", "gpu_util", "gpu_plan")[
        -1
    ] == (16, 0, 0)
    for name, usage_col in (
        ("bucket_stats", "util_max"),
        ("stream_pool_usage", "used_close"),
    ):
        assert rows(JOBS[name](spark, data_dir), "bucket_start", usage_col)[-1] == (
            bucket(16),
            0,
        )


def test_audit_counts_failures_per_check(spark, tmp_path):
    jobs = [("a", "ann", 0, 1, 100), ("a", "ann", 0, 1, 100), ("a", "bob", 0, 1, 100)]
    workers = [("a1", 1, 1, 5), ("a2", 2, 1, 5), ("x1", 1, None, None)]
    audit_df = JOBS["trace_integrity_audit"](
        spark, traces(tmp_path, jobs, workers, [(None, 1), (None, 2)])
    )
    assert rows(
        audit_df.filter("n_failed > 0"), "table_name", "check_name", "n_failed"
    ) == [
        ("trace_instances", "ends_before_start", 1),
        ("trace_instances", "missing_time", 1),
        ("trace_instances", "orphan", 1),
        ("trace_jobs", "conflicting_key", 3),
        ("trace_jobs", "missing_time", 3),
        ("trace_jobs", "repeated_row", 1),
        ("trace_machines", "null_key", 2),
        ("trace_tasks", "missing_time", 3),
        ("trace_tasks", "repeated_row", 2),
    ]


@pytest.fixture(scope="module")
def two_clusters(tmp_path_factory):
    """Write readings and forecasts for two clusters.

    In cluster 1, 'bold' under-forecasts by one GPU in total and 'calm' over-forecasts by 19,
    so their costs tie at the 95% service level.
    """
    peaks = [
        (1, 0, 4),
        (1, 0, 4),
        (1, 1, 6),
        (1, 4, 5),
        (1, 5, None),
        (2, 0, 4),
        (2, 1, 2),
        (2, 48, 9),
    ]
    forecasts = [
        (1, "calm", 0, 0),
        (1, "calm", 0, 14),
        (1, "calm", 1, 10),
        (1, "calm", 4, 10),
    ]
    forecasts += [
        (1, "bold", 0, 3),
        (1, "bold", 1, 6),
        (1, "bold", 4, 5),
        (1, "bold", 5, 0),
        (2, "calm", 0, 5),
    ]
    return write_tables(
        tmp_path_factory.mktemp("fleet"),
        pool_readings=[
            {
                "cluster_id": cluster,
                "gpu_type": "T4",
                "bucket_start": bucket(idx),
                "util_max": peak,
            }
            for cluster, idx, peak in peaks
        ],
        forecast_log=[
            {
                "forecast_id": forecast_id,
                "cluster_id": cluster,
                "gpu_type": "T4",
                "model_name": model,
            }
            | {
                "bucket_start": bucket(idx),
                "issued_at": bucket(-48),
                "predicted_peak": peak,
            }
            for forecast_id, (cluster, model, idx, peak) in enumerate(forecasts)
        ],
        gpu_prices=PRICES,
    )


FLEET_REPORTS = {
    "cheapest_model_total": (
        "cluster_id n_models best_model best_cost fleet_cost",
        [(1, 2, "bold", 38, 40), (2, 1, "calm", 2, 40)],
    ),
    "cost_by_service_level": (
        "model_name level_pct cost cost_rank",
        [
            ("bold", level, cost, 1)
            for level, cost in ((50, 2), (80, 8), (90, 18), (95, 38))
        ]
        + [("bold", 99, 198, 2)]
        + [("calm", level, 40, 2) for level in (50, 80, 90, 95)]
        + [("calm", 99, 40, 1)],
    ),
    "forecast_headroom": (
        "model_name n_train n_test headroom cost_before cost_after",
        [("bold", 2, 1, 1, 0, 2), ("calm", 2, 1, -4, 10, 2)],
    ),
    "reading_gaps": (
        "cluster_id n_buckets n_missing longest_gap n_without_peak n_repeated",
        [(1, 6, 2, 2, 1, 1), (2, 49, 46, 46, 0, 0)],
    ),
    "pooling_gain": (
        "local_day n_clusters gpus_apart gpus_together saving_pct",
        [(DAY_ONE, 2, 10, 8, 20), (DAY_TWO, 1, 9, 9, 0)],
    ),
}


@pytest.mark.parametrize("name", FLEET_REPORTS)
def test_fleet_reports_match_expected(spark, two_clusters, name):
    columns, expected = FLEET_REPORTS[name]
    assert rows(JOBS[name](spark, two_clusters), *columns.split()) == expected


def test_baseline_costs_use_last_20_percent_as_holdout(spark):
    history = [
        ("T4", bucket(idx), 5.0, 4.0, 8.0, label)
        for idx, label in enumerate([1.0, 7.0, 2.0, 3.0, 5.0])
    ]
    columns = [
        "gpu_type",
        "bucket_start",
        "util_max",
        "lag_util_max_24h",
        "plan_mean",
        LABEL,
    ]
    features = spark.createDataFrame(history, columns)
    prices = build_price_table(spark, {"T4": 2})
    costs = evaluation.compute_baseline_costs(
        evaluation.split_priced_series(features, prices, ["gpu_type"]), ["gpu_type"]
    )
    assert rows(costs, "rule_name", "cost", "coverage") == [
        ("constant", 4, 1),
        ("reserved", 6, 1),
        ("today", 0, 1),
        ("yesterday", 38, 0),
    ]

"""Test that the integrity audit compares full rows only for duplicate keys, with exact counts."""

import pytest

from crestcast.operators import audit, skew
from crestcast.plans.ingest import trace_integrity_audit
from crestcast.plans.ingest_sql import TRACE_INTEGRITY_AUDIT
from tests.support import assert_tables_equal, rows, run_sql, write_tables


def test_compares_only_rows_with_duplicate_keys(
    spark, as_if_large, monkeypatch, tmp_path
):
    compared_dfs = []

    def folded_spy(df):
        compared_dfs.append(df)
        return skew.folded(df)

    monkeypatch.setattr(audit, "folded", folded_spy)
    workers = [
        {"worker_name": name} for name in ["twice", "twice", *map(str, range(200))]
    ]
    data_dir = write_tables(
        tmp_path, trace_instances=workers, trace_sensors=workers[1:]
    )
    report = rows(trace_integrity_audit(spark, data_dir))
    assert ("trace_instances", "repeated_row", 202, 1) in report
    worker_dfs = [df for df in compared_dfs if "worker_name" in df.columns]
    worker_names = [rows(df.select("worker_name").dropna()) for df in worker_dfs]
    assert worker_names == [[("twice",), ("twice",)], []]


@pytest.mark.parametrize("n_buckets", [1, 1 << 20])
def test_edge_case_keys_match_sql_for_any_bucket_count(
    spark, as_if_large, monkeypatch, tmp_path, n_buckets
):
    monkeypatch.setattr(audit, "KEY_BUCKETS", n_buckets)
    # The names and data quality issues are synthetic.
    names = [
        None,
        None,
        None,
        "",
        "copy",
        "copy",
        "both",
        "both",
        "both",
        "Both",
        "once",
    ]
    end_times = [2, 2, 0, None, 0, 0, 2, 2, None, 2, 0]
    times = [{"start_time": 1, "end_time": end} for end in end_times]
    tasks = [
        (None, "t"),
        (None, "t"),
        ("t", None),
        (None, None),
        ("once", "t"),
        ("gone", "t"),
    ]
    usage = [
        ("once", 0.0),
        ("once", -0.0),
        ("lost", 1.0),
        ("lost", None),
        (None, 1.0),
        ("x", 1.0),
    ]
    usage += [("copy", float("nan"))] * 2
    data_dir = write_tables(
        tmp_path,
        trace_jobs=[{"job_name": name, **time} for name, time in zip(names, times)],
        trace_tasks=[{"job_name": job, "task_name": task} for job, task in tasks],
        trace_instances=[
            {"worker_name": name, "job_name": name, "task_name": "t", **time}
            for name, time in zip(names, times)
        ],
        trace_sensors=[
            {"worker_name": name, "cpu_usage": cpu_usage} for name, cpu_usage in usage
        ],
    )
    assert_tables_equal(
        trace_integrity_audit(spark, data_dir), run_sql(TRACE_INTEGRITY_AUDIT, data_dir)
    )

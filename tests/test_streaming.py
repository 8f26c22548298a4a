"""Test each stream with randomly ordered rows in three batches, injecting a failure in the second."""

import pytest
from pyspark.errors import StreamingQueryException

from crestcast.catalog import JOBS
from crestcast.operators.features import FEATURES
from crestcast.plans.feature_build_sql import CALENDAR
from crestcast.plans.forecasting import linear_quantile_fit
from crestcast.sources.stored import PartitionedLog
from crestcast.sources.tables import Tables
from crestcast.streaming import readings, readings_sql, traces_sql
from tests.support import (
    add_file,
    assert_tables_equal,
    bucket,
    rows,
    run_sql,
    stop_at,
    write_tables,
)

# Job name -> (streaming source tables, last table written by each micro-batch).
STREAMS = {
    "stream_pool_usage": (["trace_instances"], "pool_usage"),
    "stream_queue_depth": (["trace_tasks"], "queue_depth"),
    "stream_instance_sensor_join": (
        ["trace_instances", "trace_sensors"],
        "measured_runs",
    ),
    "stream_saturation_alerts": (["pool_readings"], "saturation_alerts"),
    "stream_day_ahead_labels": (["pool_readings"], "examples"),
    "stream_forecast_cost": (["forecast_log", "pool_readings"], "forecast_cost"),
}


def run_incrementally(run_job, tables, sources, inject_failure, folder):
    data_dir = write_tables(
        folder, **{t: records for t, records in tables.items() if t not in sources}
    )
    for batch_id in range(3):
        for source in sources:
            add_file(folder, source, tables[source][batch_id::3])
        if batch_id == 1:
            with inject_failure, pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                run_job(data_dir)
        else:
            result_df = run_job(data_dir)
    return result_df


@pytest.mark.parametrize("after_writing", [False, True])
@pytest.mark.parametrize("name", STREAMS)
def test_stream_output_matches_batch_query_after_restart(
    spark, invented, invented_dir, tmp_path, name, after_writing
):
    def run_job(data_dir):
        return JOBS[name](spark, data_dir, str(tmp_path / "out"))

    sql = getattr(traces_sql, name.upper(), None) or getattr(readings_sql, name.upper())
    sources, last_table = STREAMS[name]
    inject_failure = stop_at(last_table, after_writing=after_writing)
    result_df = run_incrementally(
        run_job, invented, sources, inject_failure, tmp_path / "in"
    )
    assert_tables_equal(result_df, run_sql(sql, invented_dir))


def test_day_ahead_labels_include_arbitrarily_late_readings(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    series_key = {"cluster_id": 1, "gpu_type": "T4"}
    for bucket_indices in (set(range(400)) - {60}, range(400, 800), [60]):
        records = [
            {**series_key, "bucket_start": bucket(n), "util_max": n}
            for n in bucket_indices
        ]
        add_file(tmp_path, "pool_readings", records)
        labelled_df = readings.stream_day_ahead_labels(
            spark, data_dir, str(tmp_path / "out")
        )
    assert_tables_equal(
        labelled_df, run_sql(readings_sql.STREAM_DAY_AHEAD_LABELS, data_dir)
    )


def test_micro_batches_scan_bounded_number_of_folders(
    spark, invented, tmp_path, monkeypatch
):
    folder_counts = []
    original_scan = PartitionedLog._scan

    def scan_spy(log, folders, *args):
        folder_counts.append(len(folders))
        return original_scan(log, folders, *args)

    monkeypatch.setattr(PartitionedLog, "_scan", scan_spy)
    for batch_id in range(20):
        for source in ("trace_instances", "trace_sensors"):
            add_file(tmp_path, source, invented[source][batch_id::20][:12])
    join_job = JOBS["stream_instance_sensor_join"]
    joined_df = join_job(spark, str(tmp_path), str(tmp_path / "out"), files_per_batch=1)
    assert_tables_equal(
        joined_df, run_sql(traces_sql.STREAM_INSTANCE_SENSOR_JOIN, str(tmp_path))
    )
    assert len(list(tmp_path.glob("out/measured_runs/*-batch-*"))) == 20
    assert joined_df.count() > 0 and max(folder_counts) <= 7


def test_instance_sensor_join_handles_skewed_join_key(spark, as_if_large, tmp_path):
    base_run = {
        "job_name": "job",
        "task_name": "task",
        "worker_name": "busy",
        "end_time": 9000,
    }
    runs = [{**base_run, "start_time": start_time} for start_time in range(5000)]
    data_dir = write_tables(tmp_path, trace_instances=runs)
    for gpu_util in (10, 20):
        add_file(
            tmp_path,
            "trace_sensors",
            [{"worker_name": "busy", "gpu_wrk_util": gpu_util}],
        )
        joined_df = JOBS["stream_instance_sensor_join"](
            spark, data_dir, str(tmp_path / "out")
        )
        assert_tables_equal(
            joined_df, run_sql(traces_sql.STREAM_INSTANCE_SENSOR_JOIN, data_dir)
        )


def test_streaming_forecasts_match_stored_model_predictions(
    spark, invented, invented_dir, tmp_path
):
    expected = run_sql(
        f"""
        WITH r AS (SELECT DISTINCT * FROM pool_readings),
        joined AS (
            SELECT own.* EXCLUDE (queue_mean), own.queue_mean - last.queue_mean AS queue_trend,
                   past.util_max AS lag_util_max_24h
            FROM r own
            JOIN r last USING (cluster_id, gpu_type) JOIN r past USING (cluster_id, gpu_type)
            WHERE last.bucket_start = own.bucket_start - INTERVAL 30 MINUTE
              AND past.bucket_start = own.bucket_start - INTERVAL 24 HOUR)
        SELECT * EXCLUDE (hour_sin, hour_cos, day_of_week, intercept, coefficients),
               intercept + list_dot_product(coefficients, [{", ".join(FEATURES)}]) AS forecast
        FROM (SELECT *, {CALENDAR} FROM joined WHERE COLUMNS(*) IS NOT NULL)
        JOIN models USING (cluster_id, gpu_type)""",
        invented_dir,
        models=linear_quantile_fit(spark, invented_dir)
        .drop("n_train", "train_loss")
        .toArrow(),
    )
    assert expected.num_rows > 1000
    assert_tables_equal(
        readings.stream_peak_scoring(spark, invented_dir, f"{tmp_path}/whole"), expected
    )

    def run_job(data_dir):
        models_df = spark.read.parquet(f"{tmp_path}/whole/scoring_models.parquet")
        stream_df = Tables(spark, data_dir).stream("pool_readings")
        return readings.peak_scoring(
            stream_df, models_df, str(tmp_path / "out")
        ).catch_up()

    inject_failure = stop_at("peak_forecasts", after_writing=True)
    assert_tables_equal(
        run_incrementally(
            run_job, invented, ["pool_readings"], inject_failure, tmp_path / "in"
        ),
        expected,
    )


def test_late_reading_merges_two_alerts_in_running_stream(spark, tmp_path):
    series_key = {"cluster_id": 1, "gpu_type": "T4"}
    tables = Tables(
        spark, write_tables(tmp_path, fleet_machines=[{**series_key, "cap_gpu": 10}])
    )
    alert_stream = readings.saturation_alerts(
        tables.stream("pool_readings"), tables["fleet_machines"], str(tmp_path / "out")
    )

    def process_readings(peaks):
        records = [
            {**series_key, "bucket_start": bucket(n), "util_max": p}
            for n, p in peaks.items()
        ]
        add_file(tmp_path, "pool_readings", records)
        query.processAllAvailable()
        return rows(alert_stream.table.read(), "first_bucket", "n_buckets", "peak_pct")

    query = alert_stream.follow("0 seconds")
    try:
        assert process_readings({0: 11, 2: 12, 3: 10, 4: None}) == [
            (bucket(0), 1, 110),
            (bucket(2), 1, 120),
        ]
        assert process_readings({1: 15, 0: 11}) == [(bucket(0), 3, 150)]
    finally:
        query.stop()

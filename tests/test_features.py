import logging

import pytest

from crestcast.operators import features, series
from crestcast.plans.feature_build import build_feature_file
from crestcast.plans.feature_build_sql import FEATURE_TABLE
from crestcast.schemas import (
    TIMESTAMP,
    POOL_KEYS,
    SERIES_KEYS,
    TABLE_SCHEMAS,
    STRING,
    build_schema,
)
from crestcast.sources.feature_files import VALUE_COLUMNS, scan_features, write_features
from crestcast.sources.tables import Tables
from tests.support import SPARK_ERRORS, bucket, rows, run_sql, write_tables

FEATURE_SCHEMA = build_schema(gpu_type=STRING, bucket_start=TIMESTAMP, **VALUE_COLUMNS)


def make_single_series(spark, values):
    readings = [
        (1, "T4", bucket(n), *[float(value)] * 4) for n, value in enumerate(values)
    ]
    return spark.createDataFrame(readings, TABLE_SCHEMAS["pool_readings"])


def test_label_and_lag_use_single_buckets_offset_by_24h(spark):
    labelled = features.labelled_rows(
        features.fleet_grid(make_single_series(spark, range(100))), SERIES_KEYS
    )
    assert rows(labelled, "util_max", "target_util_max_24h", "lag_util_max_24h") == [
        (value, value + 48, value - 48) for value in (48, 49, 50, 51)
    ]


@pytest.mark.parametrize(
    "gpus, warmed_up, kept", [(40.0, True, [2, 3]), (400.0, False, range(4))]
)
def test_warm_up_ends_strictly_above_threshold(spark, gpus, warmed_up, kept):
    grid = make_single_series(spark, [1, 3, 4, 2])
    capacity = spark.createDataFrame([(gpus,)], "total_capacity double")
    window = features.steady_window(
        features.cluster_load(grid, ()), capacity, (), warmdown_days=0
    )
    assert window.first().warmed_up == warmed_up
    steady_df = features.build_steady_feature_rows(grid, window, ())
    assert rows(steady_df, "bucket_start") == [(bucket(i),) for i in kept]


@pytest.mark.parametrize("n_rows, n_train", [(1, 0), (5, 4), (7, 5), (35, 28)])
def test_time_split_assigns_first_80_percent_to_train(spark, n_rows, n_train):
    split = series.time_split(
        make_single_series(spark, range(n_rows)).repartition(3), SERIES_KEYS
    )
    assert rows(split, "position", "is_test") == [
        (n + 1, n >= n_train) for n in range(n_rows)
    ]


def test_head_tail_and_first_days(spark):
    grid = make_single_series(spark, range(400))
    assert rows(series.series_head(grid, SERIES_KEYS, 2), "util_max") == [(0,), (1,)]
    assert rows(series.series_tail(grid, SERIES_KEYS, 2), "util_max") == [
        (398,),
        (399,),
    ]
    assert (
        series.filter_first_days(grid, series.time_bounds(grid, ()), ()).count()
        == 7 * 48 + 1
    )


def test_write_features_overwrites_and_round_trips_losslessly(spark, tmp_path):
    pools = [
        "T4",
        " padded ",
        'a,"b"',
        "back\\",
        "训练🚀",
        "",
        "NA",
        "null",
        "two\nlines",
        "#x",
        '"',
    ]
    numbers = (
        1 / 3,
        1e-300,
        1.7976931348623157e308,
        -0.1,
        5e-324,
        123456789.123456789,
        0.0,
        1.0,
    )
    df = spark.createDataFrame(
        [(p, bucket(17), *numbers, 0) for p in pools], FEATURE_SCHEMA
    )
    output_dir = str(tmp_path / "not" / "there")
    write_features(df.union(df), output_dir)
    loaded_df = scan_features(spark, write_features(df, output_dir))
    assert rows(loaded_df, *df.columns) == rows(df)
    assert rows(loaded_df.select("datetime_text").distinct()) == [
        ("2025-03-03 08:30:00+08:00",)
    ]


def test_write_features_does_not_overwrite_unrelated_file(spark, tmp_path):
    (tmp_path / "features.csv").write_text("notes")
    with pytest.raises(FileExistsError):
        write_features(spark.createDataFrame([], FEATURE_SCHEMA), str(tmp_path))
    assert (tmp_path / "features.csv").read_text() == "notes"


def test_scan_features_rejects_mismatched_header(spark, tmp_path):
    header = ",".join(["datetime", *POOL_KEYS, *reversed(VALUE_COLUMNS)])
    (tmp_path / "f.csv").write_text(
        f"{header}\n2025-03-03 08:30:00+08:00,T4{',1' * 9}\n"
    )
    with pytest.raises(SPARK_ERRORS, match="header"):
        scan_features(spark, str(tmp_path / "f.csv")).collect()


def test_build_summary_matches_output(spark, invented, invented_dir, tmp_path, caplog):
    expected = run_sql(FEATURE_TABLE, invented_dir).to_pandas()
    with caplog.at_level(logging.WARNING):
        build = build_feature_file(Tables(spark, invented_dir), str(tmp_path))
    assert build.total_capacity == sum(
        m.get("cap_gpu") or 0 for m in invented["trace_machines"]
    )
    assert (build.n_rows, build.warmed_up, caplog.text) == (len(expected), True, "")
    assert build.first_kept == str(expected.datetime.min().tz_convert("Asia/Shanghai"))
    header = next((tmp_path / "features.csv").glob("*.csv")).read_text().splitlines()[0]
    assert header == ",".join(expected.columns)


def test_build_warns_if_cluster_never_warms_up(spark, invented, tmp_path, caplog):
    data_dir = write_tables(
        tmp_path, **{**invented, "trace_machines": [{"cap_gpu": 1e6}]}
    )
    with caplog.at_level(logging.WARNING):
        build = build_feature_file(Tables(spark, data_dir), str(tmp_path / "out"))
    assert "never passed 7.5%" in caplog.text
    assert (build.warmed_up, build.n_rows) == (
        False,
        run_sql(FEATURE_TABLE, data_dir).num_rows,
    )

import re
from pathlib import Path

import pandas as pd
import pytest

from crestcast.catalog import JOBS, get_job_description
from crestcast.cli import main
from crestcast.plans import diagnostics, diagnostics_sql
from crestcast.sources.tables import Tables
from crestcast.sources.trace_files import land_traces
from tests.support import assert_tables_equal, bucket, rows, run_sql, sample_dir

REPORT_TABLES = [
    "capacity_report",
    "saturation",
    "saturation_outliers",
    "reservation_waste_pct",
    "load_footprint",
    "usage_exploration",
    "usage_series",
    "reservation_waste",
    "autocorrelation",
    "queue_density",
]


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_docs_list_every_job_with_description():
    docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert re.findall(r"### (.*)\n\n(.*)", docs) == [
        (name, get_job_description(name)) for name in JOBS
    ]


def test_job_output_is_named_after_job(spark, invented_dir, tmp_path):
    main(
        ["job", "capacity_inventory", "--data", invented_dir, "--output", str(tmp_path)]
    )
    output_df = spark.read.parquet(f"{tmp_path}/capacity_inventory.parquet")
    assert_tables_equal(
        output_df, run_sql(diagnostics_sql.CAPACITY_INVENTORY, invented_dir)
    )


def test_cli_builds_all_reports_from_raw_files(spark, invented_dir, tmp_path):
    raw_dir = land_traces(Tables(spark, invented_dir), str(tmp_path))
    trace_args = f"--traces {raw_dir} --format csv"
    feature_args = f"--features {tmp_path}/features.csv"
    for command in (
        f"ingest --files {raw_dir}",
        f"features {trace_args}",
        f"capacity {feature_args} --traces {tmp_path}",
        f"explore {feature_args}",
        f"backtest {feature_args} --price T4=3 --price H100=30",
        f"end-to-end {trace_args} --price T4=3",
    ):
        main([*command.split(), "--output", str(tmp_path)])

    for name in REPORT_TABLES:
        expected = run_sql(getattr(diagnostics_sql, name.upper()), invented_dir)
        assert_tables_equal(spark.read.parquet(f"{tmp_path}/{name}.parquet"), expected)
    report = pd.read_parquet(tmp_path / "backtest.parquet").set_index("gpu_type")
    assert report.status.to_dict() == {"T4": "ok", "H100": "skipped"}
    total_cost = pd.read_parquet(tmp_path / "total_cost.parquet").total_cost.item()
    assert report.total_cost["H100"] == pytest.approx(total_cost)

    explore_args = f"explore {feature_args} --output {tmp_path} --pool".split()
    main([*explore_args, "T4"])
    assert list(pd.read_parquet(tmp_path / "usage_exploration.parquet").gpu_type) == [
        "T4"
    ]
    with pytest.raises(ValueError, match="no rows for the pool 't4'"):
        main([*explore_args, "t4"])


def test_lower_service_level_reduces_waste_and_shortage_penalty(spark, tmp_path):
    main(["features", "--traces", sample_dir("sf0.001"), "--output", str(tmp_path)])
    command = (
        f"backtest --features {tmp_path}/features.csv --price T4=3 --output {tmp_path}"
    )
    reports = {}
    for level in (50, 90):
        main([*command.split(), "--level", str(level)])
        reports[level] = pd.read_parquet(tmp_path / "backtest.parquet").iloc[0]
    for model in ("linear", "boosted"):
        waste, shortage, cost = (
            f"{model}_{metric}" for metric in ("waste", "shortage", "cost")
        )
        assert reports[50][waste] < reports[90][waste]
        for report, penalty in ((reports[50], 1), (reports[90], 9)):
            assert report[cost] == pytest.approx(
                3 * (report[waste] + penalty * report[shortage])
            )


def test_single_pool_exploration_uses_global_first_week(spark):
    t4_rows = [("T4", bucket(i), 0.0, 1.0, 3.0, 0.0) for i in range(300, 700)]
    columns = [
        "gpu_type",
        "bucket_start",
        "util_mean",
        "util_max",
        "plan_mean",
        "queue_trend",
    ]
    features = spark.createDataFrame(
        [("V100", bucket(0), 0.0, 0.0, 0.0, 0.0), *t4_rows], columns
    )
    summary = diagnostics.build_exploration_tables(features, "T4")["usage_exploration"]
    assert rows(summary, "gpu_type", "week_waste") == [("T4", 2 * 37)]


@pytest.mark.parametrize(
    "option, hint",
    [("--price=T4", "expected POOL=PRICE"), ("--level=100", "between 0 and 100")],
)
def test_invalid_option_exits_with_error_message(capsys, option, hint):
    with pytest.raises(SystemExit):
        main(["backtest", "--features", "f", "--output", "o", option])
    assert hint in capsys.readouterr().err

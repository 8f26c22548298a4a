"""Test approximate aggregations against exact results."""

from contextlib import nullcontext

import numpy as np
import pytest
from pytest import approx

from crestcast.plans import demand
from crestcast.plans.demand_sql import POSITIVE_DURATION_RUNS, RUN_DAYS
from crestcast.plans.diagnostics_sql import kernel_density_sql
from tests.support import planned_as_if_crowded, run_sql, sample_dir


@pytest.fixture(params=["invented", "crowded", "sample"])
def data_dir(request, spark, invented_dir):
    with planned_as_if_crowded(spark) if request.param == "crowded" else nullcontext():
        yield sample_dir("sf0.1") if request.param == "sample" else invented_dir


def test_approx_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    runs = run_sql(POSITIVE_DURATION_RUNS, data_dir).to_pandas()
    runs = runs.assign(
        used_gpus=runs.gpu_wrk_util / 100,
        reserved_gpus=runs.plan_gpu / 100,
        seconds=runs.end_time - runs.start_time,
    )
    estimates = demand.approx_run_quantiles(spark, data_dir).collect()
    assert len(estimates) == runs.gpu_type.nunique() * 15
    runs_by_pool = dict(list(runs.groupby("gpu_type")))
    for pool, metric, pct, n_runs, estimate in estimates:
        values = runs_by_pool[pool][metric]
        min_rank = (values < estimate).sum() + 1
        max_rank = (values <= estimate).sum()
        tolerance = 0.001 * n_runs + 1
        assert n_runs == len(values)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= n_runs * pct / 100 <= max_rank + tolerance
        )


def test_distinct_counts_are_within_tolerance_and_run_counts_are_exact(spark, data_dir):
    exact = run_sql(
        f"""
        WITH days AS ({RUN_DAYS}),
        periods AS (
            SELECT *, 'day' AS grain, local_day AS period_start FROM days
            UNION ALL
            SELECT *, 'week', date_trunc('week', local_day)::DATE FROM days
            WHERE piece_start + seconds = end_time OR isodow(local_day) = 7)
        SELECT gpu_type, grain, period_start, count(*) AS n_runs,
               count(DISTINCT job_name) AS n_jobs, count(DISTINCT worker_name) AS n_workers,
               count(DISTINCT machine) AS n_machines
        FROM periods GROUP BY ALL""",
        data_dir,
    )
    estimated, exact = (
        table.to_pandas().set_index(["gpu_type", "grain", "period_start"]).sort_index()
        for table in (demand.approx_active_counts(spark, data_dir).toArrow(), exact)
    )
    assert estimated.n_runs.equals(exact.n_runs)
    assert ((estimated - exact).abs() <= np.maximum(0.05 * exact, 2)).all(axis=None)


def test_approx_usage_density_is_within_one_percent_of_exact(spark, data_dir):
    usage_pct_sql = f"""SELECT gpu_type, 100 * gpu_wrk_util / plan_gpu AS v FROM ({POSITIVE_DURATION_RUNS})
                 WHERE gpu_wrk_util > 0 AND plan_gpu > 0"""
    exact = run_sql(kernel_density_sql(usage_pct_sql, "gpu_type", "0", "100"), data_dir)
    estimated, exact = (
        table.to_pandas().set_index(["gpu_type", "point_no"]).sort_index()
        for table in (demand.approx_usage_density(spark, data_dir).toArrow(), exact)
    )
    assert estimated.n_values.equals(exact.n_values)
    assert estimated[["x", "bandwidth"]].to_numpy() == approx(
        exact[["x", "bandwidth"]].to_numpy()
    )
    tolerance = 0.01 * exact.groupby("gpu_type").density.transform("max")
    assert ((estimated.density - exact.density).abs() <= tolerance).all()

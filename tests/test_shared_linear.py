"""Tests for data-parallel linear quantile regression and the queue wait forecast that uses it."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from crestcast.models import linear, shared_linear
from crestcast.operators.queueing import WAIT_FEATURES
from crestcast.plans import waits
from crestcast.plans.waits_sql import QUEUE_WAIT_EXAMPLES
from crestcast.runtime import materialize
from tests.losses import (
    least_loss_by_enumeration,
    near_least_loss,
    pinball_loss,
    with_intercept,
)
from tests.support import (
    assert_tables_equal,
    executed_plans,
    rows,
    run_sql,
    sample_dir,
    get_shuffles,
    write_tables,
)


def make_varied_groups():
    rng = np.random.default_rng(0)

    def make_group(key, n_rows, label_fn):
        a = rng.normal(size=n_rows) * 1e4
        b = rng.integers(0, 3, n_rows).astype(float)
        return pd.DataFrame(
            {"key": key, "a": a, "b": b, "y": label_fn(a, b, rng.random(n_rows))}
        )

    return pd.concat(
        [
            make_group("large", 40_000, lambda a, b, u: a / 100 + (1 + 50 * b) * u),
            make_group("heavy tail", 3000, lambda a, b, u: (1 + b) / u),
            make_group("mostly zero", 3000, lambda a, b, u: 1e5 * (u < 0.04 * b)),
            make_group("exact", 500, lambda a, b, u: 3 + 2 * a - b),
            make_group("collinear", 500, lambda a, b, u: u - b).assign(
                a=lambda pdf: 2 * pdf.b + 1
            ),
            make_group("constant", 500, lambda a, b, u: u).assign(a=0.1, b=0.0),
            make_group("tiny", 12, lambda a, b, u: u),
            make_group("single", 1, lambda a, b, u: u),
        ]
    )


@pytest.mark.parametrize("level_pct", [50, 95])
def test_distributed_fit_is_within_one_percent_of_minimum_loss(spark, level_pct):
    train_df = materialize(spark.createDataFrame(make_varied_groups()).repartition(8))
    with executed_plans(spark) as plans:
        models = shared_linear.fit(train_df, "key", level_pct, ["a", "b"], "y")
    assert not any(" y#" in shuffle for shuffle in get_shuffles(plans))
    assert len(plans) < 35

    scored = linear.predict(models, train_df, ["key"], ["a", "b"]).toArrow().to_pandas()
    assert scored.key.nunique() == 8
    for key, group in scored.groupby("key"):
        design = with_intercept(group[["a", "b"]])
        quantile = level_pct / 100
        min_loss_fn = least_loss_by_enumeration if key == "tiny" else near_least_loss
        loss = pinball_loss(group.y, group.forecast, quantile)
        assert (
            loss <= 1.01 * min_loss_fn(design, group.y.to_numpy(), quantile) + 2e-4
        ), key
        assert group.n_train.max() == len(group)
        assert group.train_loss.max() == pytest.approx(loss, abs=1e-8)


def test_fit_drops_rows_with_nulls_and_raises_on_non_convergence(spark, monkeypatch):
    data = [("k", 1.0, 5.0), ("k", None, 9.0), ("k", 2.0, None), (None, 1.0, 1.0)]
    train_df = spark.createDataFrame(data, "key string, a double, y double")
    models = shared_linear.fit(train_df, "key", 95, ["a"], "y")
    assert rows(models, "key", "n_train", "bias") == [("k", 1, 5)]
    monkeypatch.setattr(shared_linear, "_MOST_PASSES", 2)
    with pytest.raises(ArithmeticError, match="for k"):
        shared_linear.fit(train_df.fillna(0.0), "key", 95, ["a"], "y")


def test_wait_forecast_fits_near_optimal_linear_model_per_pool(spark):
    data_dir = sample_dir("sf0.01")
    forecasts = waits.queue_wait_forecast(spark, data_dir).toArrow()
    examples = run_sql(QUEUE_WAIT_EXAMPLES, data_dir)
    assert_tables_equal(
        forecasts.drop("forecast"), examples.select(forecasts.column_names[:-1])
    )

    join_keys = ["gpu_type", "submit_time", "plan_gpu"]
    joined = examples.to_pandas().merge(
        forecasts.to_pandas()[[*join_keys, "forecast"]].drop_duplicates()
    )
    assert len(joined) == len(examples)
    for _, pool in joined.groupby("gpu_type"):
        design = with_intercept(pool[list(WAIT_FEATURES)])
        is_train = pool.is_train.to_numpy()
        linear_fit = design @ np.linalg.lstsq(design, pool.forecast)[0]
        assert pool.forecast.to_numpy() == pytest.approx(linear_fit, abs=1e-3)
        train_pdf = pool[is_train]
        min_loss = near_least_loss(design[is_train], train_pdf.wait_seconds)
        assert (
            pinball_loss(train_pdf.wait_seconds, train_pdf.forecast)
            <= 1.01 * min_loss + 0.001
        )


def test_wait_forecast_trains_only_on_waits_known_at_cutoff(spark, tmp_path):
    submit_times = [0, 10, 20, 30, 40, 50, 60, 70, 70, 90]
    start_times = [5, 15, 70, None, 45, 55, 500, 60, 900, None]
    tasks = [(f"j{i}", start, "T4") for i, start in enumerate(start_times)] + [
        ("j0", 3, "V100")
    ]
    data_dir = write_tables(
        tmp_path,
        trace_jobs=[
            {"job_name": f"j{i}", "start_time": time}
            for i, time in enumerate(submit_times)
        ],
        trace_tasks=[
            {"job_name": job, "start_time": start, "gpu_type": pool, "plan_gpu": 100}
            for job, start, pool in tasks
        ],
    )
    forecasts = waits.queue_wait_forecast(spark, data_dir)
    split_col = (
        when(col("is_train"), "train").when(col("is_test"), "test").otherwise("neither")
    )
    actual = rows(forecasts.select("gpu_type", "job_name", split_col, "forecast"))
    expected_splits = (
        "train train neither neither train train neither test test test".split()
    )
    assert [row[2:] for row in actual] == [
        *((split, 5) for split in expected_splits),
        ("test", None),
    ]

"""Test model training jobs, checking rows against SQL and losses against independent solvers."""

import logging

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from crestcast.models import evaluation
from crestcast.operators.audit import INTENDED_KEYS
from crestcast.operators.features import FEATURES, LABEL
from crestcast.plans import backtest, daily, forecasting, ingest_sql
from crestcast.plans.feature_build_sql import CALENDAR, FEATURE_TABLE
from crestcast.plans.fleet_sql import FLEET_GRID, SERIES_CAPACITY
from crestcast.plans.forecasting_sql import SPLIT_ROWS, TRAIN_TEST_SPLIT
from crestcast.plans.incremental import TraceStore
from crestcast.plans.timeline_sql import POOL_GRID
from crestcast.runtime import materialize
from crestcast.sources.stored import KeyedTable
from crestcast.sources.tables import Tables, build_price_table
from tests.losses import best_constant, near_least_loss, pinball_loss, with_intercept
from tests.support import (
    SPARK_ERRORS,
    assert_tables_equal,
    bucket,
    get_file_mtimes,
    rows,
    run_sql,
    sample_dir,
    write_tables,
)

SERIES_KEYS = ["cluster_id", "gpu_type"]
BUCKET_KEYS = [*SERIES_KEYS, "bucket_start"]


@pytest.fixture(params=["invented", "sample"])
def data_dir(request, invented_dir):
    return invented_dir if request.param == "invented" else sample_dir("sf0.01")


@pytest.fixture
def split(data_dir):
    return run_sql(SPLIT_ROWS, data_dir).to_pandas().sort_values(BUCKET_KEYS)


def to_pandas(df):
    return df.toArrow().to_pandas()


def filter_trained_series(split):
    return split.groupby(SERIES_KEYS).filter(lambda series: not series.is_test.all())


def join_features(forecasts, split, copies=1):
    """Join forecasts to their feature rows and assert that they cover those rows exactly."""
    joined = to_pandas(forecasts).merge(
        split, on=[*BUCKET_KEYS, "is_test"], how="outer"
    )
    assert len(joined) == copies * len(split)
    assert joined.actual.equals(joined[LABEL]) and np.isfinite(joined.forecast).all()
    return joined


def build_design_matrix(series):
    return with_intercept(series[list(FEATURES)].to_numpy(float))


def assert_optimal_loss(loss, train, quantile=0.95):
    reference_loss = near_least_loss(build_design_matrix(train), train[LABEL], quantile)
    assert 0.99 * reference_loss - 1e-5 <= loss <= reference_loss + 1e-5


def assert_reported_costs(report, test, unit_price, prefix=""):
    waste = (test.forecast - test.actual).clip(lower=0).sum()
    shortage = (test.actual - test.forecast).clip(lower=0).sum()
    reported = [report[prefix + metric] for metric in ("waste", "shortage", "cost")]
    assert reported == approx([waste, shortage, unit_price * (waste + 19 * shortage)])


def test_linear_coefficients_reproduce_reported_optimal_loss(spark, data_dir, split):
    models = to_pandas(forecasting.linear_quantile_fit(spark, data_dir)).set_index(
        SERIES_KEYS
    )
    by_series = split[~split.is_test].groupby(SERIES_KEYS)
    assert len(models) == len(by_series)
    for key, train in by_series:
        model = models.loc[key]
        loss = pinball_loss(
            train[LABEL],
            build_design_matrix(train) @ [model.intercept, *model.coefficients],
        )
        assert (model.n_train, model.train_loss) == approx((len(train), loss), abs=1e-7)
        assert_optimal_loss(loss, train)


def test_linear_forecasts_are_linear_and_optimal_at_each_quantile(
    spark, data_dir, split
):
    joined = join_features(
        forecasting.linear_quantile_forecast(spark, data_dir),
        filter_trained_series(split),
        copies=4,
    )
    for (*_, level_pct), series in joined.groupby([*SERIES_KEYS, "level_pct"]):
        design = build_design_matrix(series)
        train = series[~series.is_test]
        linear_fit = design @ np.linalg.lstsq(design, series.forecast)[0]
        assert linear_fit == approx(series.forecast.to_numpy(), abs=1e-6)
        loss = pinball_loss(train.actual, train.forecast, level_pct / 100)
        assert_optimal_loss(loss, train, level_pct / 100)


def test_calibration_coverage_matches_sql(spark, invented_dir):
    expected = run_sql(
        """SELECT gpu_type, level_pct, count(*) FILTER (is_test) AS n_test,
                  avg(covered) FILTER (NOT is_test) AS train_coverage_pct,
                  avg(covered) FILTER (is_test) AS test_coverage_pct,
                  avg(miss * (level_pct / 100 - (miss < 0)::INT)) FILTER (is_test) AS test_loss
           FROM (SELECT *, actual - forecast AS miss, 100 * (miss <= 1e-6)::INT AS covered
                 FROM forecasts)
           GROUP BY ALL""",
        invented_dir,
        forecasts=forecasting.linear_quantile_forecast(spark, invented_dir).toArrow(),
    )
    assert_tables_equal(forecasting.forecast_calibration(spark, invented_dir), expected)
    assert expected.to_pandas().eval("train_coverage_pct > level_pct - 2").all()


def test_boosted_forecasts_beat_constant_baseline(spark, data_dir, split):
    joined = join_features(
        forecasting.boosted_quantile_forecast(spark, data_dir),
        filter_trained_series(split),
    )
    train = joined[~joined.is_test]
    train = train.assign(
        constant=train.groupby(SERIES_KEYS).actual.transform(best_constant)
    )
    for _, series in train.groupby(SERIES_KEYS):
        assert pinball_loss(series.actual, series.forecast) <= pinball_loss(
            series.actual, series.constant
        )
    assert pinball_loss(train.actual, train.forecast) < 0.6 * pinball_loss(
        train.actual, train.constant
    )
    assert (train.actual <= train.forecast + 1e-6).mean() > 0.9


def test_shared_forecasts_beat_constant_utilization_baseline(spark, data_dir, split):
    with_capacity = filter_trained_series(split).merge(
        run_sql(SERIES_CAPACITY, data_dir).to_pandas()
    )
    with_capacity = with_capacity[with_capacity.total_capacity > 0]
    train = join_features(
        forecasting.shared_boosted_forecast(spark, data_dir), with_capacity
    ).query("~is_test")
    actual = train.actual / train.total_capacity
    forecast = train.forecast / train.total_capacity
    baseline = actual.groupby(train.gpu_type).transform(best_constant)
    assert pinball_loss(actual, forecast) < 0.7 * pinball_loss(actual, baseline)


@pytest.mark.parametrize(
    "job",
    [
        forecasting.linear_quantile_forecast,
        forecasting.boosted_quantile_forecast,
        forecasting.shared_boosted_forecast,
    ],
)
def test_held_out_rows_do_not_leak_into_training(
    spark, invented, invented_dir, tmp_path, job
):
    def is_held_out(reading):
        return reading["cluster_id"] == 1 and reading["bucket_start"] > bucket(420)

    altered = [
        {**r, "util_max": 999.0} if is_held_out(r) else r
        for r in invented["pool_readings"]
    ]
    altered_dir = write_tables(tmp_path, **{**invented, "pool_readings": altered})
    before, after = (
        materialize(job(spark, input_dir)) for input_dir in (invented_dir, altered_dir)
    )
    assert rows(before.where("is_test")) != rows(after.where("is_test"))
    assert rows(before.where("not is_test")) == rows(after.where("not is_test"))


def test_folds_train_only_on_labels_available_at_origin(spark, data_dir, split):
    folds = to_pandas(forecasting.rolling_origin_backtest(spark, data_dir))
    remaining_folds = {
        (f.cluster_id, f.gpu_type, f.fold_no): f for f in folds.itertuples()
    }
    for key, series in split.groupby(SERIES_KEYS):
        for fold_no in (1, 2, 3, 4):
            origin, test_end = (
                len(series) * (decile + fold_no) // 10 for decile in (5, 6)
            )
            train = series[: max(origin - 48, 0)]
            test = series[origin:test_end]
            if len(train) and len(test):
                fold = remaining_folds.pop((*key, fold_no))
                assert (fold.n_train, fold.n_test) == (len(train), len(test))
                assert fold.test_from == test.bucket_start.min()
                assert fold.cost / test.unit_price.max() == approx(
                    fold.waste + 19 * fold.shortage
                )
                assert_optimal_loss(fold.train_loss, train)
    assert not remaining_folds


def test_parameter_search_selects_lowest_validation_loss(spark, data_dir, split):
    trials = to_pandas(forecasting.boosted_parameter_search(spark, data_dir)).groupby(
        SERIES_KEYS
    )
    train_sets = {
        key: group
        for key, group in split[~split.is_test].groupby(SERIES_KEYS)
        if len(group) > 1
    }
    assert trials.groups.keys() == train_sets.keys()
    for key, group in trials:
        labels = train_sets[key][LABEL].to_numpy()
        n_fit = len(labels) * 4 // 5
        assert set(zip(group.n_fit, group.n_valid)) == {(n_fit, len(labels) - n_fit)}
        losses = group.pivot(index="n_trees", columns="max_depth", values="fit_loss")
        assert (list(losses.index), list(losses.columns)) == ([50, 100, 200], [3, 5])
        assert (losses.diff().dropna() <= 1e-12).all(axis=None)
        assert (
            group.fit_loss.max()
            <= pinball_loss(labels[:n_fit], best_constant(labels[:n_fit])) + 1e-12
        )
        ranked = group.sort_values(["valid_loss", "n_trees", "max_depth"])
        assert list(ranked.is_best) == [True] + [False] * 5


def test_feature_importance_ranks_all_features_per_trained_series(
    spark, data_dir, split
):
    ranks = to_pandas(forecasting.boosted_feature_importance(spark, data_dir)).groupby(
        SERIES_KEYS
    )
    assert (
        ranks.groups.keys()
        == filter_trained_series(split).groupby(SERIES_KEYS).groups.keys()
    )
    for _, group in ranks:
        assert set(group.feature_name) == set(FEATURES)
        assert group.sort_values("importance_rank").gain.is_monotonic_decreasing


def test_train_and_test_sets_are_written_with_features(spark, invented_dir, tmp_path):
    forecasting.train_test_split(spark, invented_dir, str(tmp_path))
    columns = ", ".join([*BUCKET_KEYS, *FEATURES, LABEL])
    for name, condition in {"train": "NOT is_test", "test": "is_test"}.items():
        expected = run_sql(
            f"SELECT {columns} FROM ({SPLIT_ROWS}) WHERE {condition}", invented_dir
        )
        assert_tables_equal(spark.read.parquet(f"{tmp_path}/{name}.parquet"), expected)


def test_fleet_backtest_costs_match_written_forecasts(
    spark, data_dir, tmp_path, caplog
):
    with caplog.at_level(logging.WARNING):
        report = forecasting.fleet_backtest(spark, data_dir, str(tmp_path))
    columns = [*SERIES_KEYS, "status", "n_train", "n_test", "unit_price"]
    assert_tables_equal(
        report.select(columns), run_sql(TRAIN_TEST_SPLIT, data_dir).select(columns)
    )
    assert "no training rows for " in caplog.text

    report = to_pandas(report).set_index(SERIES_KEYS)
    forecasts = to_pandas(spark.read.parquet(f"{tmp_path}/test_forecasts.parquet"))
    assert len(forecasts) == 2 * report[report.status == "ok"].n_test.sum()
    for (*key, model), test in forecasts.groupby([*SERIES_KEYS, "model_name"]):
        summary = report.loc[tuple(key)]
        assert_reported_costs(summary, test, summary.unit_price, f"{model}_")
    ok = report[report.status == "ok"]
    skipped = report[report.status == "skipped"]
    assert (
        ok.best_model
        == np.where(ok.linear_cost <= ok.boosted_cost, "linear", "boosted")
    ).all()
    assert skipped.filter(regex="linear|boosted|best").isna().all(axis=None)
    min_cost = report[["linear_cost", "boosted_cost"]].min(axis=1)
    assert list(report.total_cost) == approx(
        list(min_cost.groupby("cluster_id").transform("sum"))
    )


def join_previous_day_features(forecasts, data_dir):
    """Join next-day forecasts to the features 24 hours before their target, grouped by series."""
    inputs = run_sql(
        f"""SELECT *, bucket_start + INTERVAL 24 HOUR AS target_bucket, {CALENDAR},
                   lag(util_max, 48) OVER (series ORDER BY bucket_start) AS lag_util_max_24h
            FROM ({FLEET_GRID}) WINDOW series AS (PARTITION BY cluster_id, gpu_type)
            QUALIFY row_number() OVER (series ORDER BY bucket_start DESC) <= 48""",
        data_dir,
    ).to_pandas()
    return forecasts.merge(
        inputs, on=[*SERIES_KEYS, "target_bucket", "util_max"]
    ).groupby(SERIES_KEYS)


def predict_with_trees(model, values):
    prediction = model.base
    for tree in range(200):
        node = 0
        while node < 31:
            split_idx = 31 * tree + node
            node = (
                2 * node
                + 1
                + (
                    values[model.split_features[split_idx]]
                    >= model.thresholds[split_idx]
                )
            )
        prediction += model.leaves[32 * tree + node - 31]
    return prediction


def test_boosted_next_day_forecasts_match_saved_trees(spark, invented_dir, tmp_path):
    forecasts = to_pandas(
        forecasting.next_day_boosted_forecast(spark, invented_dir, str(tmp_path))
    )
    models = pd.read_parquet(tmp_path / "boosted_models.parquet")
    by_series = join_previous_day_features(forecasts, invented_dir)
    assert len(forecasts) == 48 * len(models) > 0
    for model in models.itertuples():
        series = by_series.get_group((model.cluster_id, model.gpu_type))
        expected = [
            predict_with_trees(model, values)
            for values in series[list(FEATURES)].to_numpy(float)
        ]
        assert list(series.forecast) == approx(expected)


def test_linear_next_day_forecasts_match_saved_models(spark, data_dir, split, tmp_path):
    forecasts = to_pandas(forecasting.next_day_forecast(spark, data_dir, str(tmp_path)))
    models = to_pandas(
        spark.read.parquet(f"{tmp_path}/linear_models.parquet")
    ).set_index(SERIES_KEYS)
    by_series = join_previous_day_features(forecasts, data_dir)
    assert len(forecasts) == 48 * len(split.groupby(SERIES_KEYS))
    for key, history in split.groupby(SERIES_KEYS):
        series = by_series.get_group(key)
        model = models.loc[key]
        z_scores = (series[list(FEATURES)].to_numpy(float) - model.means) / model.scales
        assert series.forecast.to_numpy() == approx(
            model.bias + z_scores @ model.weights
        )
        assert (len(series), set(series.n_train)) == (48, {len(history)})
        assert_optimal_loss(series.train_loss.max(), history)


def test_provisioning_rounds_forecasts_up_to_whole_gpus(spark, invented_dir):
    expected = run_sql(
        f"""SELECT cluster_id, gpu_type, total_capacity, max(needed)::BIGINT AS peak_gpus,
                   greatest(peak_gpus, total_capacity) - total_capacity AS missing_gpus,
                   sum(total_capacity - least(needed, total_capacity)) / 2 AS spare_gpu_hours,
                   2 * spare_gpu_hours * unit_price AS saving
            FROM (SELECT *, greatest(ceil(forecast), 0) AS needed FROM forecasts)
            JOIN gpu_prices USING (gpu_type)
            LEFT JOIN ({SERIES_CAPACITY}) USING (cluster_id, gpu_type)
            GROUP BY cluster_id, gpu_type, total_capacity, unit_price""",
        invented_dir,
        forecasts=forecasting.next_day_forecast(spark, invented_dir).toArrow(),
    )
    assert_tables_equal(
        forecasting.next_day_provisioning(spark, invented_dir), expected
    )


def test_forecasts_are_upserted_by_target_bucket(spark, invented, tmp_path):
    def forecast_as_of(cutoff):
        readings = [
            r
            for r in invented["pool_readings"]
            if (r["cluster_id"], r["gpu_type"]) == (1, "V100")
            and r["bucket_start"] <= bucket(cutoff)
        ]
        data_dir = write_tables(
            tmp_path / f"until{cutoff}", **{**invented, "pool_readings": readings}
        )
        return forecasting.next_day_forecast(spark, data_dir, str(tmp_path))

    initial_df = forecast_as_of(595)
    latest_df = forecast_as_of(619)
    keys = [*SERIES_KEYS, "target_bucket"]
    stored_df = KeyedTable(
        spark, f"{tmp_path}/linear_forecasts", latest_df.schema, keys
    ).read()
    assert 48 < stored_df.count() < 96
    assert_tables_equal(
        stored_df, latest_df.unionByName(initial_df.join(latest_df, keys, "left_anti"))
    )


def test_resumed_run_matches_trace_backtest(spark, data_dir, tmp_path, monkeypatch):
    def failing_forecasts(*args, original=evaluation.both_forecasts):
        return original(*args).where("assert_true(gpu_type != 'T4') is null")

    run_dir = tmp_path / "run"
    with monkeypatch.context() as patched, pytest.raises(SPARK_ERRORS):
        patched.setattr(evaluation, "both_forecasts", failing_forecasts)
        backtest.trace_to_cost_run(spark, data_dir, str(run_dir))
    completed_mtimes = get_file_mtimes(run_dir / "landing") | get_file_mtimes(
        run_dir / "features.csv"
    )
    # Simulate partial output from an interrupted write.
    (run_dir / "forecasts.parquet").mkdir(exist_ok=True)
    (run_dir / "forecasts.parquet" / "part-0.parquet").write_text("PAR1")
    forecasts = to_pandas(backtest.trace_to_cost_run(spark, data_dir, str(run_dir)))
    assert completed_mtimes.items() <= get_file_mtimes(run_dir).items()

    report = to_pandas(backtest.backtest(spark, data_dir, str(tmp_path))).set_index(
        "gpu_type"
    )
    timeline = pd.read_parquet(tmp_path / "backtest_timeline.parquet").sort_values(
        "bucket_start"
    )
    features = run_sql(FEATURE_TABLE, data_dir).to_pandas()
    features = features[features.gpu_type.isin(report.index)]
    assert len(forecasts) == 2 * len(features)
    assert set(report.index[report.status == "ok"]) == set(features.gpu_type)
    joined = forecasts.merge(features).sort_values("datetime")
    for (pool, model), group in joined.groupby(["gpu_type", "model_name"]):
        n_train = len(group) * 4 // 5
        summary = report.loc[pool]
        train, test = group[:n_train], group[n_train:]
        assert (summary.n_train, summary.n_test) == (len(train), len(test))
        assert (
            test.is_test.all() and not train.is_test.any() and train.cost.isna().all()
        )
        assert_reported_costs(summary, test, summary.unit_price, f"{model}_")
        loss = pinball_loss(train[LABEL], train.forecast)
        assert summary[f"{model}_train_loss"] == approx(loss)
        assert summary[f"{model}_cost"] == approx(test.cost.sum())
        assert loss <= pinball_loss(train[LABEL], best_constant(train[LABEL]))
        if model == "linear":
            assert_optimal_loss(loss, train)
        timeline_rows = timeline.query("gpu_type == @pool and model_name == @model")
        assert list(timeline_rows.is_short) == list(test.actual > test.forecast)[-240:]

    total_cost = report[["linear_cost", "boosted_cost"]].min(axis=1).sum()
    assert list(report.total_cost) == approx([total_cost] * 4)
    assert pd.read_parquet(run_dir / "total_cost.parquet").total_cost.item() == approx(
        total_cost
    )


def test_rerun_picks_up_new_traces_and_service_level(
    spark, invented, invented_dir, tmp_path
):
    partial_tables = {**invented, "trace_instances": invented["trace_instances"][::2]}
    prices = build_price_table(spark, {"T4": 1})
    run_dir = tmp_path / "run"

    def run(data_dir, level_pct):
        outputs = backtest.run_traces_to_cost(
            Tables(spark, data_dir), prices, str(run_dir), level_pct
        )
        return to_pandas(
            outputs["forecasts"].where("model_name = 'linear'").orderBy("bucket_start")
        )

    run(write_tables(tmp_path / "half", **partial_tables), 95)
    p95_forecasts = run(invented_dir, 95)
    feature_mtimes = get_file_mtimes(run_dir / "features.csv")
    expected = run_sql(
        f"FROM ({FEATURE_TABLE}) WHERE gpu_type = 'T4' ORDER BY datetime", invented_dir
    )
    assert list(p95_forecasts.actual) == approx(expected[LABEL].to_pylist())
    assert run(invented_dir, 50.5).forecast.mean() < p95_forecasts.forecast.mean()
    assert get_file_mtimes(run_dir / "features.csv") == feature_mtimes


def test_single_pool_backtest_matches_full_run_and_supports_custom_levels(
    spark, invented_dir, tmp_path
):
    forecasts = to_pandas(
        backtest.single_pool_backtest(spark, invented_dir, str(tmp_path))
    )
    inputs = f"{tmp_path}/features.csv", Tables(spark, invented_dir)["gpu_prices"]
    report = (
        backtest.run_backtest(*inputs, str(tmp_path))["backtest"]
        .where("gpu_type = 'V100'")
        .first()
    )
    joined = forecasts.merge(
        run_sql(FEATURE_TABLE, invented_dir).to_pandas()
    ).sort_values("datetime")
    assert len(joined) == len(forecasts) == 4 * (report.n_train + report.n_test)
    for (level_pct, model), group in joined.groupby(["level_pct", "model_name"]):
        train = group[: report.n_train]
        test = group[report.n_train :]
        residual = test.actual - test.forecast
        penalty = {95: 19, 99.5: 199}[level_pct]
        assert list(test.cost) == approx(
            list(report.unit_price * np.maximum(-residual, penalty * residual))
        )
        assert (
            train.cost.isna().all()
            and list(group.datetime[group.in_timeline]) == list(test.datetime)[-240:]
        )
        quantile = level_pct / 100
        loss = pinball_loss(train.actual, train.forecast, quantile)
        assert loss <= pinball_loss(
            train.actual, best_constant(train.actual, quantile), quantile
        )
        if model == "linear":
            assert_optimal_loss(loss, train, quantile)
        if level_pct == 95:
            assert test.cost.sum() == approx(report[f"{model}_cost"])

    backtest.run_pool_backtest(
        *inputs, "V100", str(tmp_path), [12.5], timeline_buckets=7
    )
    assert (
        list(pd.read_parquet(tmp_path / "pool-V100/timeline.parquet").level_pct)
        == [12.5] * 14
    )
    assert (
        list(pd.read_parquet(tmp_path / "pool-V100/costs.parquet").n_test)
        == [report.n_test] * 2
    )
    with pytest.raises(ValueError, match="no rows for the pool 'V100 '"):
        backtest.run_pool_backtest(*inputs, "V100 ", str(tmp_path))


def merge_with_sql(data_dir):
    def build_upsert_sql(table, keys):
        parse_sql = getattr(ingest_sql, f"PARSE_{table[6:-1].upper()}_LINES")
        return f"""
            WITH latest AS (
                SELECT * EXCLUDE (line_id) FROM ({parse_sql})
                WHERE COLUMNS([{str(keys)[1:-1]}]) IS NOT NULL
                QUALIFY line_id = max(line_id) OVER (PARTITION BY {", ".join(keys)}))
            FROM latest UNION ALL FROM {table} ANTI JOIN latest USING ({", ".join(keys)})"""

    return {
        table: run_sql(build_upsert_sql(table, keys), data_dir)
        for table, keys in INTENDED_KEYS.items()
    }


def test_daily_run_forecasts_from_merged_traces(spark, tmp_path):
    data_dir = sample_dir("sf0.001")
    output_dir = tmp_path / "out"
    merged_dir = write_tables(tmp_path / "merged", **merge_with_sql(data_dir))
    forecasts = to_pandas(
        daily.delivery_to_forecast_run(spark, data_dir, str(output_dir))
    )
    history = run_sql(FEATURE_TABLE, merged_dir).to_pandas().groupby("gpu_type")
    last_days = run_sql(
        f"""SELECT *, bucket_start + INTERVAL 24 HOUR AS target_bucket, {CALENDAR},
                   lag(util_max, 48) OVER (pool ORDER BY bucket_start) AS lag_util_max_24h
            FROM ({POOL_GRID}) WINDOW pool AS (PARTITION BY gpu_type)
            QUALIFY row_number() OVER (pool ORDER BY bucket_start DESC) <= 48
            ORDER BY bucket_start""",
        merged_dir,
    ).to_pandas()
    assert len(forecasts) == 4 * 2 * 48
    for (pool, model_name), group in forecasts.sort_values("target_bucket").groupby(
        ["gpu_type", "model_name"]
    ):
        last_day = last_days[last_days.gpu_type == pool]
        train = history.get_group(pool)
        inputs, output_features = last_day[list(FEATURES)].to_numpy(float), list(
            FEATURES[:5]
        )
        assert list(group.target_bucket) == list(last_day.target_bucket) and set(
            group.n_train
        ) == {len(train)}
        assert group[output_features].to_numpy() == approx(
            last_day[output_features].to_numpy(), abs=1e-9
        )
        model = (
            pd.read_parquet(output_dir / f"{model_name}_models.parquet")
            .set_index("gpu_type")
            .loc[pool]
        )
        if model_name == "linear":
            assert_optimal_loss(group.train_loss.max(), train)
            expected = (
                model.bias + (inputs - model.means) / model.scales @ model.weights
            )
        else:
            assert group.train_loss.max() <= pinball_loss(
                train[LABEL], best_constant(train[LABEL])
            )
            expected = [predict_with_trees(model, values) for values in inputs]
        assert list(group.forecast) == approx(list(expected))


def test_delivery_merges_are_incremental_and_idempotent(spark, tmp_path):
    def merge_delivery(*raw_lines):
        lines = [(line_id, "machines", text) for line_id, text in enumerate(raw_lines)]
        traces.merge(
            spark.createDataFrame(lines, ["line_id", "file_kind", "line_text"])
        )
        return rows(traces["trace_machines"], "machine", "cap_gpu")

    machines = [{"machine": name, "cap_gpu": 1} for name in ("a", "a", "b", "b", None)]
    traces = TraceStore(spark, str(tmp_path / "stored"))
    traces.start(Tables(spark, write_tables(tmp_path, trace_machines=machines)))
    # Synthetic input lines; the last two are invalid.
    first_batch = ["a,T4,1,1,2", "a,T4,1,1,", ",T4,1,1,9", "broken"]
    assert merge_delivery(*first_batch) == [("a", None), ("b", 1), ("b", 1), (None, 1)]
    expected = [("a", 8), ("b", 1), ("b", 1), ("c", 4), (None, 1)]
    assert (
        merge_delivery("c,T4,1,1,4", "a,T4,1,1,8")
        == merge_delivery(*first_batch)
        == expected
    )
    assert rows(traces.set_aside.read(), "line_id", "reason") == [
        (2, "no_key"),
        (3, "field_count"),
    ]

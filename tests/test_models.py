import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id, when
from pytest import approx

from crestcast.models import boosted, linear, shared, trees
from crestcast.models.boosted import BoostingParams
from crestcast.operators.series import standardize
from crestcast.runtime import materialize
from tests.losses import (
    best_constant,
    least_loss_by_enumeration,
    pinball_loss,
    with_intercept,
)
from tests.support import bucket, get_physical_plan, rows

COLUMNS = ["a", "b", "noise"]


def make_step_function_rows(n_rows, seed, key="k"):
    """Generate rows whose label is a step function of ``a`` plus a random term scaled by ``b``.

    The ``noise`` feature is independent of the label.
    """
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(rng.random((n_rows, 3)), columns=COLUMNS)
    return pdf.assign(key=key, y=10 * (pdf.a > 0.5) + 4 * pdf.b * rng.random(n_rows))


def true_quantile(pdf):
    return 10 * (pdf.a > 0.5) + 4 * pdf.b * 0.95


def test_standardization_uses_population_stddev_and_unit_scale_for_constants(spark):
    data = [("k", bucket(0), 1.0, 0.1, False), ("k", bucket(1), 3.0, 0.1, False)]
    data += [("k", bucket(2), 5.0, 1.1, True)]
    df = spark.createDataFrame(data, ["key", "bucket_start", "a", "b", "is_test"])
    assert rows(standardize(df, ["key"], "ab"), "z_a", "z_b") == [
        (-1, 0),
        (1, 0),
        (3, 1),
    ]
    train_df = df.where("not is_test").withColumn("y", df.a)
    model = linear.fit(train_df, ["key"], features="ab", label="y").first()
    assert (model.means, model.scales) == ([2, 0.1], [1, 1])


@pytest.mark.parametrize("quantile", [0.5, 0.95, 0.99])
@pytest.mark.parametrize("seed", range(5))
def test_linear_solver_minimizes_pinball_loss(quantile, seed):
    rng = np.random.default_rng(seed)
    design = with_intercept(rng.normal(size=(16, 2)))
    y = (design @ [1, 2, -3] + rng.standard_cauchy(16)) * 10.0 ** (3 * seed - 6)
    loss = pinball_loss(
        y, design @ linear.solve_quantile_regression(design, y, quantile), quantile
    )
    assert loss == approx(
        least_loss_by_enumeration(design, y, quantile), rel=1e-5, abs=0
    )


@pytest.mark.parametrize("n_rows", [1, 2, 5, 60])
def test_linear_solver_handles_collinear_and_underdetermined_data(n_rows):
    x = np.arange(n_rows, dtype=float)
    design = with_intercept(
        np.column_stack([x, 2 * x, np.zeros(n_rows), np.ones(n_rows), x % 3])
    )
    for y in (3 + x - x % 3, np.zeros(n_rows)):
        assert design @ linear.solve_quantile_regression(design, y, 0.95) == approx(
            y, abs=1e-7
        )


def test_linear_fit_recovers_coefficients_per_key(spark):
    pdf = pd.concat(
        [make_step_function_rows(40, 0, "up"), make_step_function_rows(40, 1, "down")]
    )
    pdf["y"] = np.where(pdf.key == "up", 5 + 2 * pdf.a, -1 - 300 * pdf.b)
    models = linear.fit(
        spark.createDataFrame(pdf), ["key"], features=COLUMNS, label="y"
    )
    coefficients = {
        key: [bias, *weights]
        for key, bias, weights in models.select(
            "key", *linear.unscaled_parameters()
        ).collect()
    }
    assert coefficients["up"] == approx([5, 2, 0, 0], abs=1e-6)
    assert coefficients["down"] == approx([-1, 0, -300, 0], abs=1e-6)


def fit_exhaustive_tree(x, residual, depth):
    """Fit a tree by exhaustive split search and return per-row leaf values and the total gain."""
    neg_gradient = (residual > 0) - 0.05

    def node_score(mask):
        return neg_gradient[mask].sum() ** 2 / (mask.sum() + 1)

    parent_score = node_score(np.ones(len(x), bool))
    splits = (
        [column < threshold for column in x.T for threshold in np.unique(column)]
        if depth
        else []
    )
    gains = [node_score(left) + node_score(~left) - parent_score for left in splits]
    if max(gains, default=0) <= 1e-6:
        return np.full(len(x), best_constant(residual)), 0
    leaf_values = np.zeros(len(x))
    gain = max(gains)
    left = splits[np.argmax(gains)]
    for mask in (left, ~left):
        leaf_values[mask], subtree_gain = fit_exhaustive_tree(
            x[mask], residual[mask], depth - 1
        )
        gain += subtree_gain
    return leaf_values, gain


def test_boosted_tree_matches_exhaustive_split_search(spark):
    pdf = pd.concat(
        [make_step_function_rows(90 + 20 * seed, seed, f"k{seed}") for seed in range(8)]
    )
    train_df = spark.createDataFrame(pdf)
    models = boosted.fit(
        train_df, ["key"], BoostingParams(n_trees=1, max_depth=2), COLUMNS, "y"
    )
    gains = {model.key: sum(model.gains) for model in models.collect()}
    for key, group in (
        shared.predict(models, train_df, "key", COLUMNS).toPandas().groupby("key")
    ):
        base = best_constant(group.y)
        leaf_values, gain = fit_exhaustive_tree(
            group[COLUMNS].to_numpy(), group.y.to_numpy() - base, 2
        )
        assert gains[key] == approx(gain)
        assert group.forecast.to_numpy() == approx(base + 0.05 * leaf_values)


def test_boosting_generalizes_and_ranks_noise_feature_last(spark):
    train_df, test_df = (
        spark.createDataFrame(make_step_function_rows(4000, seed)) for seed in (0, 1)
    )
    models = materialize(boosted.fit(train_df, ["key"], features=COLUMNS, label="y"))
    scored = shared.predict(models, test_df, "key", COLUMNS).toPandas()
    assert pinball_loss(scored.y, scored.forecast) < 1.5 * pinball_loss(
        scored.y, true_quantile(scored)
    )
    assert 0.88 < (scored.y <= scored.forecast).mean() < 0.98
    importance = boosted.feature_importance(models, ["key"], COLUMNS)
    assert rows(importance, "importance_rank", "feature_name")[-1] == (3, "noise")
    assert sum(share for (share,) in rows(importance, "gain_share")) == approx(1)


@pytest.mark.parametrize("rows_per_batch", ["1", "64", "10000"])
def test_boosted_model_is_independent_of_row_order_and_other_series(
    spark, configure, rows_per_batch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch})
    single_series = make_step_function_rows(150, 0)
    all_series = pd.concat(
        [
            single_series,
            *(make_step_function_rows(n, n, f"other{n}") for n in range(1, 60, 7)),
        ]
    )
    single_model, all_models = (
        boosted.fit(
            spark.createDataFrame(pdf), ["key"], BoostingParams(30), COLUMNS, "y"
        )
        for pdf in (single_series, all_series.sample(frac=1, random_state=0))
    )
    assert all_models.where("key = 'k'").collect() == single_model.collect()


def test_native_spark_predictions_match_numpy_exactly(spark):
    settings_by_key = {
        "deep": BoostingParams(),
        "stumps": BoostingParams(n_trees=3, max_depth=1),
    }
    model_dfs = (
        boosted.fit(
            spark.createDataFrame(make_step_function_rows(400, 0, key)),
            ["key"],
            settings,
            COLUMNS,
            "y",
        )
        for key, settings in settings_by_key.items()
    )
    models = materialize(DataFrame.union(*model_dfs))
    pdf = pd.concat(
        [make_step_function_rows(300, 1, key) for key in (*settings_by_key, "unknown")]
    )
    test_df = spark.createDataFrame(pdf).withColumn("a", when(col("b") > 0.1, col("a")))
    scored = boosted.predict(models, test_df, ["key"], COLUMNS)
    assert not re.findall(
        "Python|InArrow|InPandas", get_physical_plan(scored).replace("ToPythonRDD", "")
    )
    actual = scored.toArrow().to_pandas()
    assert list(actual) == [*pdf, "forecast"] and len(actual) == 600
    for model in boosted.to_model_dicts(models.toArrow()):
        group = actual[actual.key == model["key"]]
        assert list(group.forecast) == list(
            boosted.predict_ensemble(model, group[COLUMNS].to_numpy())
        )


def test_boosted_forecasts_are_stable_under_feature_rounding_error(spark):
    pdf = make_step_function_rows(300, seed=1).round(1)
    models = boosted.fit(
        spark.createDataFrame(pdf), ["key"], BoostingParams(20), COLUMNS, "y"
    )
    [model], x = boosted.to_model_dicts(models.toArrow()), pdf[COLUMNS].to_numpy()
    for direction in (-np.inf, np.inf):
        perturbed_forecasts = boosted.predict_ensemble(
            model, np.nextafter(x, direction)
        )
        assert list(perturbed_forecasts) == list(boosted.predict_ensemble(model, x))


def test_constant_labels_produce_model_without_splits(spark):
    train_df = spark.createDataFrame(make_step_function_rows(30, 0).assign(y=2.5))
    models = boosted.fit(train_df, ["key"], BoostingParams(5), COLUMNS, "y")
    assert set(rows(shared.predict(models, train_df, "key", COLUMNS), "forecast")) == {
        (2.5,)
    }
    importance = boosted.feature_importance(models, ["key"], COLUMNS)
    assert set(rows(importance, "n_splits", "gain_share")) == {(0, None)}


def fit_distributed(train_df, settings):
    return shared.fit(train_df, "key", settings, COLUMNS, "y")


def test_first_distributed_tree_matches_single_task_fit(spark):
    train_df = spark.createDataFrame(
        make_step_function_rows(3000, 0).round({"a": 1, "b": 1, "noise": 1})
    )
    settings = BoostingParams(n_trees=1, max_depth=3)
    [distributed] = fit_distributed(train_df, settings).collect()
    [local] = boosted.fit(train_df, ["key"], settings, COLUMNS, "y").collect()
    assert (distributed.base, distributed.split_features) == (
        local.base,
        local.split_features,
    )
    assert distributed.thresholds == local.thresholds
    assert distributed.leaves == approx(local.leaves, rel=0.022)


@pytest.mark.parametrize(
    "settings",
    [BoostingParams(n_trees=24, max_depth=3, rate=0.25), BoostingParams()],
    ids=["plain", "staggered"],
)
def test_distributed_boosting_loss_is_comparable_to_single_task_fit(spark, settings):
    pdf = pd.concat(
        [
            make_step_function_rows(4000, 0, "x"),
            make_step_function_rows(3000, 1, "y"),
            make_step_function_rows(50, 2),
        ]
    )
    train_df = spark.createDataFrame(pdf)
    test_df = spark.createDataFrame(
        pd.concat([make_step_function_rows(2000, 3, key) for key in "xy"])
    )
    distributed_models = fit_distributed(train_df, settings)
    assert rows(distributed_models, "key") == [("k",), ("x",), ("y",)]
    distributed, local = (
        shared.predict(models, test_df, "key", COLUMNS).toPandas()
        for models in (
            distributed_models,
            boosted.fit(train_df, ["key"], settings, COLUMNS, "y"),
        )
    )
    assert pinball_loss(distributed.y, distributed.forecast) < 1.1 * pinball_loss(
        local.y, local.forecast
    )
    assert pinball_loss(distributed.y, distributed.forecast) < 0.25 * pinball_loss(
        distributed.y, best_constant(distributed.y)
    )


def test_distributed_model_is_independent_of_partition_count(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(shared, "_FEWEST_ROWS_PER_TASK", 1)
    train_df = spark.createDataFrame(make_step_function_rows(1500, 0))
    settings = BoostingParams(3, 2)
    expected = fit_distributed(train_df, settings).collect()
    configure({"spark.sql.shuffle.partitions": "7"})
    assert fit_distributed(train_df.repartition(5), settings).collect() == expected


@pytest.fixture
def training_passes(monkeypatch):
    """Record the input histograms and resulting decisions of each distributed boosting pass."""
    original_choose, calls = shared._choose, []

    def choose_spy(histograms, *args):
        decisions = original_choose(histograms, *args)
        calls.append((histograms, decisions))
        return decisions

    monkeypatch.setattr(shared, "_choose", choose_spy)
    return calls


def count_nonempty_partitions(df):
    return len(set(df.select(spark_partition_id()).collect()))


def test_extra_shuffle_partitions_add_no_work_per_training_pass(
    spark, configure, monkeypatch, training_passes
):
    monkeypatch.setattr(shared, "_FEWEST_ROWS_PER_TASK", 1)
    configure({"spark.sql.shuffle.partitions": "24"})
    fit_distributed(
        spark.createDataFrame(make_step_function_rows(1500, 0)), BoostingParams(1, 1)
    )
    assert len(training_passes) == 2
    for histograms, _ in training_passes:
        assert (
            count_nonempty_partitions(histograms)
            == spark.sparkContext.defaultParallelism
        )
        assert sum(len(histogram.counts) for histogram in histograms.collect()) < 16_000


def test_exceeding_task_row_limit_adds_partitions_without_changing_model(
    spark, configure, monkeypatch, training_passes
):
    pdf = pd.concat(
        [make_step_function_rows(1000, 0, "x"), make_step_function_rows(500, 1, "y")]
    )
    train_df = spark.createDataFrame(pdf)
    settings = BoostingParams(3, 2)
    expected = fit_distributed(train_df, settings).collect()
    monkeypatch.setattr(shared, "_FEWEST_ROWS_PER_TASK", 1)
    monkeypatch.setattr(shared, "_MOST_ROWS_PER_TASK", 200)
    monkeypatch.setattr(shared, "_TALLIES_PER_TASK", 4)
    monkeypatch.setattr(shared, "_ROWS_PER_BLOCK", 50)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    assert fit_distributed(train_df, settings).collect() == expected
    assert [count_nonempty_partitions(df) for df in training_passes[-3]] == [8, 2]


@pytest.mark.parametrize("levels", [(0, 1, 2, 3, 4), (2, 4), (1, 9)])
def test_multi_level_histograms_match_row_by_row_counts(levels):
    rng = np.random.default_rng(0)
    bins = rng.integers(0, 256, (3, 500), np.uint8)
    residuals = rng.normal(size=500)
    split_features = rng.integers(0, 3, (10, 511))
    split_bins = rng.integers(0, 257, (10, 511))
    nodes = {
        level: shared._traverse_tree(
            bins, split_features[level], split_bins[level], level
        )
        for level in levels
    }
    actual = {}
    for histogram in shared._init_histograms(levels, 10, len(bins)):
        histogram.add(nodes, bins, residuals)
        actual.update(histogram.by_level())
    for level in levels:
        expected = np.zeros((2**level, 2, len(bins), trees.BINS), int)
        for row, node in enumerate(
            trees.traverse_trees(bins, split_features, split_bins, level)[level]
        ):
            expected[
                node, : 1 + (residuals[row] > 0), range(len(bins)), bins[:, row]
            ] += 1
        assert np.array_equal(actual[level], expected.reshape(2**level, -1))


def test_distributed_model_is_independent_of_other_group_sizes(spark):
    def fit_with_other_group(n_other_rows):
        pdf = pd.concat(
            [
                make_step_function_rows(800, 0, "x"),
                make_step_function_rows(n_other_rows, 1, "y"),
            ]
        )
        models = fit_distributed(
            spark.createDataFrame(pa.table(pdf.to_dict("list"))), BoostingParams(4)
        )
        return models.where("key = 'x'").collect()

    assert fit_with_other_group(10) == fit_with_other_group(510_000)


def test_trees_are_staggered_only_at_low_learning_rates():
    assert shared.passes(BoostingParams(2, 1, rate=0.05)) == [
        {0: 0},
        {1: 0, 0: 1},
        {1: 1},
    ]
    assert shared.passes(BoostingParams(2, 1, rate=0.5)) == [
        {0: 0},
        {1: 0},
        {0: 1},
        {1: 1},
    ]
    assert len(shared.passes(BoostingParams())) == 205


def test_each_staggered_tree_reduces_training_loss(spark):
    pdf = make_step_function_rows(1500, 0)
    settings = BoostingParams(n_trees=12, max_depth=2)
    model = fit_distributed(spark.createDataFrame(pdf), settings).first()
    x = pdf[COLUMNS].to_numpy()
    losses = [
        pinball_loss(pdf.y, boosted.predict_ensemble(model, x, n_trees))
        for n_trees in range(1, 13)
    ]
    assert len(losses) == 12 and (np.diff(losses) < 0).all()

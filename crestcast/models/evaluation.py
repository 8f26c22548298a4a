"""Backtesting and evaluation of the forecasting models.

A *split* DataFrame holds the priced feature rows plus the columns added by ``series.time_split``.
"""

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count_if,
    floor,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from crestcast.functions.clock import BUCKETS_PER_DAY
from crestcast.functions.cost import (
    SERVICE_LEVEL_PCT,
    checked_level,
    error_cost,
    pinball_loss,
    shortage,
    waste,
)
from crestcast.models import boosted, linear, shared
from crestcast.models.groups import Sample, forecast_per_group, repartition_by_key
from crestcast.operators import costs, series
from crestcast.operators.features import CALENDAR_FEATURES, LABEL, LOAD_FEATURES
from crestcast.operators.relations import explode_rows, with_total
from crestcast.runtime import materialize
from crestcast.schemas import INT, STRING, build_schema

# In order of preference: the simpler model wins a tie.
MODEL_NAMES = ("linear", "boosted")

SEARCH_DEPTHS = (3, 5)
SEARCH_TREES = (50, 100, 200)

# Start of each fold's test period, in tenths of the series length.
FOLD_TENTHS = (6, 7, 8, 9)

# Quantile regression fits some rows exactly. Count them as covered despite numerical error.
_FIT_TOLERANCE = 1e-6


def split_priced_series(
    features: DataFrame, prices: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join features to prices, repartition by key for fitting, and add the train/test split."""
    return series.time_split(
        repartition_by_key(costs.with_prices(features, prices), keys), keys
    )


def get_training_rows(split: DataFrame) -> DataFrame:
    """Return the rows in the training set."""
    return split.filter(~col("is_test"))


def split_summary(
    split: DataFrame, expected_series: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each expected series' ``status``, price, and train/test row counts and time ranges."""
    conditions = {"train": ~col("is_test"), "test": col("is_test")}
    aggs = [
        count_if(condition).alias(f"n_{name}") for name, condition in conditions.items()
    ]
    for name, condition in conditions.items():
        bucket = when(condition, col("bucket_start"))
        aggs += [F.min(bucket).alias(f"{name}_from"), F.max(bucket).alias(f"{name}_to")]
    stats = split.groupBy(*keys).agg(*aggs)
    status = when(col("n_train") > 0, "ok").otherwise("skipped").alias("status")
    return (
        expected_series.join(stats, list(keys), "left")
        .fillna(0, ["n_train", "n_test"])
        .select(*keys, status, "unit_price", *stats.drop(*keys).columns)
    )


def linear_forecasts(
    split: DataFrame, keys: Sequence[str], level_pcts: Sequence[int]
) -> DataFrame:
    """Return the linear forecast for every row at each ``level_pct``."""
    forecaster = partial(linear.forecaster, level_pcts=level_pcts)
    return forecast_per_group(
        split, keys, forecaster, build_schema(level_pct=INT), ["bucket_start"]
    )


def boosted_forecasts(split: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Forecast every row using one gradient-boosted model per series."""
    return forecast_per_group(
        split, keys, boosted.forecaster, build_schema(), ["bucket_start"]
    )


def both_forecasts(
    split: DataFrame, keys: Sequence[str], level_pct: float = SERVICE_LEVEL_PCT
) -> DataFrame:
    """Return each row's linear and boosted forecasts, with ``model_name`` and ``unit_price``."""
    level_pct = checked_level(level_pct)
    forecasters = {
        "linear": partial(linear.forecaster, level_pcts=[level_pct]),
        "boosted": partial(boosted.forecaster, level_pct=level_pct),
    }

    def run_forecasters(samples: Sequence[Sample]) -> Iterator[tuple[Sample, dict]]:
        for name, forecaster in forecasters.items():
            for sample, result in forecaster(samples):
                yield sample, {**result, "model_name": name}

    passthrough_cols = ["bucket_start", "unit_price"]
    return forecast_per_group(
        split, keys, run_forecasters, build_schema(model_name=STRING), passthrough_cols
    )


def with_row_costs(forecasts: DataFrame, level_pct: float | Column) -> DataFrame:
    """Add a ``cost`` column to the output of ``both_forecasts``. It is null on training rows."""
    value_cols = col("actual"), col("forecast")
    cost = error_cost(
        waste(*value_cols), shortage(*value_cols), col("unit_price"), level_pct
    )
    return forecasts.withColumn("cost", when(col("is_test"), cost))


def calibration(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute training coverage, test coverage and test loss per key and ``level_pct``."""
    is_test = col("is_test")
    actual = col("actual")
    forecast = col("forecast")
    covered_pct = (actual <= forecast + _FIT_TOLERANCE).cast("double") * 100
    loss = pinball_loss(actual, forecast, col("level_pct"))
    return forecasts.groupBy(*keys, "level_pct").agg(
        count_if(is_test).alias("n_test"),
        avg(when(~is_test, covered_pct)).alias("train_coverage_pct"),
        avg(when(is_test, covered_pct)).alias("test_coverage_pct"),
        avg(when(is_test, loss)).alias("test_loss"),
    )


def _metric_aggregates(level_pct: float | Column = SERVICE_LEVEL_PCT) -> list[Column]:
    is_test = col("is_test")
    actual = col("actual")
    forecast = col("forecast")
    return [
        avg(pinball_loss(when(~is_test, actual), forecast, level_pct)).alias(
            "train_loss"
        ),
        *costs.error_totals(when(is_test, actual), forecast),
    ]


def model_costs(
    forecasts: DataFrame,
    keys: Sequence[str],
    level_pct: float | Column = SERVICE_LEVEL_PCT,
) -> DataFrame:
    """Aggregate ``both_forecasts`` by key and model: training loss; test waste, shortage, cost."""
    totals = forecasts.groupBy(*keys, "model_name", "unit_price").agg(
        *_metric_aggregates(level_pct)
    )
    return totals.select("*", costs.cost_from_error_totals(level_pct))


def compare_models(
    costs_by_model: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    cluster_keys: Sequence[str],
) -> DataFrame:
    """Pivot ``model_costs``, join to ``split_summary`` and sum the lowest costs per cluster."""
    pivot_aggs = {
        f"{name}_{metric}": F.max(when(col("model_name") == name, col(metric)))
        for name in MODEL_NAMES
        for metric in ("train_loss", "waste", "shortage", "cost")
    }
    preference = array_position(array(*map(lit, MODEL_NAMES)), col("model_name"))
    pivot_aggs["best_model"] = min_by("model_name", struct("cost", preference))
    pivoted = costs_by_model.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in pivot_aggs.items()),
        F.min("cost").alias("best_cost"),
    )
    comparison = materialize(summary.join(pivoted, list(keys), "left"))
    return with_total(comparison, cluster_keys, "best_cost", "total_cost").select(
        *keys, "status", "n_train", "n_test", "unit_price", *pivot_aggs, "total_cost"
    )


def compute_baseline_costs(split: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the test cost of four naive baselines that a trained model should outperform."""
    rules = {
        "today": "util_max",
        "yesterday": "lag_util_max_24h",
        "reserved": "plan_mean",
        "constant": "best_constant",
    }
    forecasts = explode_rows(
        *({"rule_name": r, "forecast": col(name)} for r, name in rules.items())
    )
    with_quantile = series.with_training_quantile(
        split.filter(col("n_train") > 0),
        keys,
        col(LABEL),
        SERVICE_LEVEL_PCT,
        "best_constant",
    )
    scored = with_quantile.filter("is_test").select(
        *keys, "unit_price", col(LABEL).alias("actual"), forecasts
    )
    totals = costs.provisioning_cost(scored, [*keys, "rule_name"])
    return totals.drop("unit_price").withColumnRenamed("n_buckets", "n_test")


def backtest_rolling_origin(split: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Backtest the linear model on successive tenths of each series, using an expanding window.

    Training ends one day before each test period to avoid leaking labels not yet known by then.
    """
    position = col("position")
    n_rows = col("n_rows")
    folds = explode_rows(
        *(
            {
                "fold_no": fold_no,
                "origin": floor(n_rows * tenth / 10),
                "horizon": floor(n_rows * (tenth + 1) / 10),
            }
            for fold_no, tenth in enumerate(FOLD_TENTHS, start=1)
        )
    )
    origin = col("origin")
    horizon = col("horizon")
    train_end = origin - BUCKETS_PER_DAY
    fold_rows = (
        split.select("*", folds)
        .withColumn("is_test", position > origin)
        .filter((train_end > 0) & (horizon > origin))
        .filter(position <= when(col("is_test"), horizon).otherwise(train_end))
    )
    passthrough_cols = ["bucket_start", "unit_price"]
    is_test = col("is_test")
    totals = (
        forecast_per_group(
            fold_rows,
            keys,
            linear.forecaster,
            build_schema(),
            passthrough_cols,
            variants=["fold_no"],
        )
        .groupBy(*keys, "fold_no", "unit_price")
        .agg(
            count_if(~is_test).alias("n_train"),
            count_if(is_test).alias("n_test"),
            F.min(when(is_test, col("bucket_start"))).alias("test_from"),
            *_metric_aggregates(),
        )
    )
    return totals.select("*", costs.cost_from_error_totals()).drop("unit_price")


def parameter_search(
    split: DataFrame,
    keys: Sequence[str],
    depths: Sequence[int] = SEARCH_DEPTHS,
    tree_counts: Sequence[int] = SEARCH_TREES,
) -> DataFrame:
    """Grid-search boosted models, validating on the last 20% of each series' training rows."""
    validation_split = series.time_split(get_training_rows(split), keys)
    forecaster = partial(boosted.forecaster, depths=depths, tree_counts=tree_counts)
    is_validation = col("is_test")
    loss = pinball_loss(col("actual"), col("forecast"))
    rank_window = Window.partitionBy(*keys).orderBy(
        "valid_loss", "n_trees", "max_depth"
    )
    return (
        forecast_per_group(
            validation_split, keys, forecaster, build_schema(max_depth=INT, n_trees=INT)
        )
        .groupBy(*keys, "max_depth", "n_trees")
        .agg(
            count_if(~is_validation).alias("n_fit"),
            count_if(is_validation).alias("n_valid"),
            avg(when(~is_validation, loss)).alias("fit_loss"),
            avg(when(is_validation, loss)).alias("valid_loss"),
        )
        .withColumn("is_best", row_number().over(rank_window) == 1)
    )


def global_model_forecasts(
    split_with_capacity: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Forecast with one boosted model per GPU type, trained on all its series together.

    Loads are normalised by each series' ``total_capacity`` to be comparable across cluster sizes.
    """
    capacity = col("total_capacity")
    normalized = materialize(
        split_with_capacity.filter(col("n_train") > 0).select(
            *keys,
            "bucket_start",
            "is_test",
            capacity,
            *((col(name) / capacity).alias(name) for name in LOAD_FEATURES),
            *CALENDAR_FEATURES,
            LABEL,
            (col(LABEL) / capacity).alias("target_share"),
        )
    )
    models = shared.fit(get_training_rows(normalized), "gpu_type", label="target_share")
    return shared.predict(models, normalized, "gpu_type").select(
        *keys,
        "bucket_start",
        "is_test",
        col(LABEL).alias("actual"),
        (col("forecast") * capacity).alias("forecast"),
    )

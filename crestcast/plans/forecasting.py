"""Train, evaluate and apply next-day peak forecasting models for all priced series in the fleet."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, inline, struct

from crestcast.functions.clock import DAY_SECONDS, shift_time
from crestcast.functions.cost import SERVICE_LEVEL_PCT, checked_level
from crestcast.models import boosted, evaluation, linear
from crestcast.operators import features, series
from crestcast.operators.capacity import provisioning_plan, with_capacity
from crestcast.operators.costs import with_prices
from crestcast.operators.features import FEATURES, LABEL
from crestcast.plans import fleet
from crestcast.plans.backtest import log_skipped_series
from crestcast.runtime import materialize
from crestcast.schemas import CLUSTER_KEYS, POOL_KEYS, SERIES_KEYS
from crestcast.sources import storage
from crestcast.sources.stored import KeyedTable, generate_batch_label
from crestcast.sources.tables import Tables

FORECAST_LEVEL_PCTS = (50, 90, 95, 99)


def _load_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    prices_df = Tables(spark, data_dir)["gpu_prices"]
    return evaluation.split_priced_series(
        fleet.fleet_features(spark, data_dir), prices_df, SERIES_KEYS
    )


def _expected_series(tables: Tables) -> DataFrame:
    """Return every combination of cluster and priced pool, including those with no readings."""
    price_rows = tables["gpu_prices"].agg(collect_list(struct("*"))).scalar()
    clusters_df = tables["pool_readings"].select(*CLUSTER_KEYS).distinct()
    return clusters_df.withColumn("prices", price_rows).select(
        *CLUSTER_KEYS, inline("prices")
    )


def train_test_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each priced series' training and test sets, and return their sizes and time ranges."""
    split_df = materialize(_load_train_test_split(spark, data_dir))
    examples_df = split_df.select(
        *SERIES_KEYS, "bucket_start", *FEATURES, LABEL, "is_test"
    )
    datasets = {
        "train": evaluation.get_training_rows(examples_df).drop("is_test"),
        "test": examples_df.filter("is_test").drop("is_test"),
    }
    storage.write_tables(
        spark, datasets, storage.resolve_output_folder(spark, output_dir)
    )
    return evaluation.split_summary(
        split_df, _expected_series(Tables(spark, data_dir)), SERIES_KEYS
    )


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each series' features to z-scores using only its training set statistics."""
    trainable_df = _load_train_test_split(spark, data_dir).filter(col("n_train") > 0)
    scaled_df = series.standardize(trainable_df, SERIES_KEYS, FEATURES)
    return scaled_df.select(
        *SERIES_KEYS, "bucket_start", "is_test", LABEL, *(f"z_{f}" for f in FEATURES)
    )


def linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit scaling parameters and a linear model per priced series, in the format used for scoring."""
    return linear.fit(
        evaluation.get_training_rows(_load_train_test_split(spark, data_dir)),
        SERIES_KEYS,
    )


def linear_quantile_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear 0.95-quantile model per priced series and return its unscaled parameters."""
    models_df = linear_models(spark, data_dir)
    return models_df.select(
        *SERIES_KEYS, "n_train", *linear.unscaled_parameters(), "train_loss"
    )


def linear_quantile_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day peaks with linear models at four service levels. Quantiles may cross."""
    return evaluation.linear_forecasts(
        _load_train_test_split(spark, data_dir), SERIES_KEYS, FORECAST_LEVEL_PCTS
    )


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the empirical coverage of the linear forecasts per GPU type and service level."""
    return evaluation.calibration(linear_quantile_forecast(spark, data_dir), POOL_KEYS)


def boosted_quantile_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the 0.95 quantile of the next-day peak with one boosted tree model per series."""
    return evaluation.boosted_forecasts(
        _load_train_test_split(spark, data_dir), SERIES_KEYS
    )


def boosted_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the importance of the eight features in each series' boosted model."""
    models_df = boosted.fit(
        evaluation.get_training_rows(_load_train_test_split(spark, data_dir)),
        SERIES_KEYS,
    )
    return boosted.feature_importance(models_df, SERIES_KEYS)


def boosted_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the depth and number of trees for each series without using its test set."""
    return evaluation.parameter_search(
        _load_train_test_split(spark, data_dir), SERIES_KEYS
    )


def shared_boosted_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with one boosted model per GPU type, so short series benefit from pooled data."""
    machines_df = Tables(spark, data_dir)["fleet_machines"]
    with_capacity_df = with_capacity(
        _load_train_test_split(spark, data_dir), machines_df, SERIES_KEYS
    )
    return evaluation.global_model_forecasts(
        with_capacity_df.filter(col("total_capacity") > 0), SERIES_KEYS
    )


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear forecast over four successive periods to check that its cost is stable."""
    return evaluation.backtest_rolling_origin(
        _load_train_test_split(spark, data_dir), SERIES_KEYS
    )


def naive_forecast_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test set cost of four naive provisioning baselines."""
    return evaluation.compute_baseline_costs(
        _load_train_test_split(spark, data_dir), SERIES_KEYS
    )


def fleet_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    level_pct: float = SERVICE_LEVEL_PCT,
) -> DataFrame:
    """Write test forecasts; return both models' cost per series and the lower total per cluster."""
    split_df = materialize(_load_train_test_split(spark, data_dir))
    forecasts_df = materialize(
        evaluation.both_forecasts(split_df, SERIES_KEYS, level_pct)
    )
    test_forecasts_df = forecasts_df.filter("is_test").drop("is_test")
    storage.write_table(
        test_forecasts_df,
        storage.resolve_output_folder(spark, output_dir),
        "test_forecasts",
    )
    summary_df = evaluation.split_summary(
        split_df, _expected_series(Tables(spark, data_dir)), SERIES_KEYS
    )
    model_costs_df = evaluation.model_costs(forecasts_df, SERIES_KEYS, level_pct)
    comparison_df = evaluation.compare_models(
        model_costs_df, summary_df, SERIES_KEYS, CLUSTER_KEYS
    )
    log_skipped_series(comparison_df, SERIES_KEYS)
    return comparison_df


def _forecast_next_day(
    tables: Tables,
    folder: str,
    name: str,
    fit: Callable,
    predict: Callable,
    columns: Sequence[str],
) -> DataFrame:
    """Train on all history and forecast the 24 hours after each series' last reading.

    The models are written to ``<name>_models`` and read back for scoring. The forecasts are upserted
    into ``<name>_forecasts``, where they replace earlier ones for the same buckets only.
    """
    grid_df = features.fleet_grid(tables["pool_readings"])
    lead_lag_df = materialize(features.with_daily_lead_lag(grid_df, SERIES_KEYS))
    history_df = fleet.trim_to_steady_window(
        features.drop_unlabelled(lead_lag_df), tables["fleet_machines"]
    )
    fitted_models_df = fit(with_prices(history_df, tables["gpu_prices"]), SERIES_KEYS)
    stored_models_df = storage.write_table(fitted_models_df, folder, f"{name}_models")

    last_day_df = features.with_calendar_features(
        lead_lag_df.filter(col(LABEL).isNull())
    )
    target_bucket = shift_time("bucket_start", DAY_SECONDS).alias("target_bucket")
    forecasts_df = predict(stored_models_df, last_day_df, SERIES_KEYS).select(
        *SERIES_KEYS, target_bucket, *columns
    )
    path = f"{folder}/{name}_forecasts"
    batch_label = generate_batch_label()
    forecast_table = KeyedTable(
        tables.spark, path, forecasts_df.schema, [*SERIES_KEYS, "target_bucket"]
    )
    forecast_table.write(forecasts_df, batch_label)
    return forecast_table.batch(batch_label)


def next_day_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    level_pct: float = SERVICE_LEVEL_PCT,
) -> DataFrame:
    """Forecast each series' peaks for the day after its last reading with a stored linear model."""
    tables = Tables(spark, data_dir)
    folder = storage.resolve_output_folder(spark, output_dir)
    columns = ["n_train", "util_max", "train_loss", "forecast"]
    fit = partial(linear.fit, level_pcts=[checked_level(level_pct)])
    return _forecast_next_day(tables, folder, "linear", fit, linear.predict, columns)


def next_day_boosted_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    level_pct: float = SERVICE_LEVEL_PCT,
) -> DataFrame:
    """Forecast each series' peaks for the day after its last reading with a stored boosted model."""
    tables = Tables(spark, data_dir)
    folder = storage.resolve_output_folder(spark, output_dir)
    columns = ["util_max", "forecast"]
    fit = partial(
        boosted.fit, settings=boosted.BoostingParams(level_pct=checked_level(level_pct))
    )
    return _forecast_next_day(tables, folder, "boosted", fit, boosted.predict, columns)


def next_day_provisioning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    level_pct: float = SERVICE_LEVEL_PCT,
) -> DataFrame:
    """Compute each series' required GPUs, shortfall and releasable GPUs from its next-day forecast."""
    tables = Tables(spark, data_dir)
    forecasts_df = next_day_forecast(spark, data_dir, output_dir, level_pct)
    priced_df = with_prices(forecasts_df, tables["gpu_prices"])
    return provisioning_plan(
        with_capacity(priced_df, tables["fleet_machines"], SERIES_KEYS), SERIES_KEYS
    )

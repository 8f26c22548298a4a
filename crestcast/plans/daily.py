"""Daily job that ingests a new delivery and forecasts the next day for each priced pool."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from crestcast.functions.clock import DAY_SECONDS, shift_time
from crestcast.functions.cost import SERVICE_LEVEL_PCT, checked_level, pinball_loss
from crestcast.models import boosted, linear
from crestcast.operators import features
from crestcast.operators.costs import with_prices
from crestcast.operators.features import LABEL, LOAD_FEATURES
from crestcast.plans.feature_build import build_feature_file
from crestcast.plans.incremental import TraceStore
from crestcast.plans.maintained import refresh_grid
from crestcast.runtime import materialize, map_concurrently
from crestcast.schemas import POOL_KEYS
from crestcast.sources import storage
from crestcast.sources.feature_files import scan_features
from crestcast.sources.tables import Tables


def run_daily_forecast(
    traces: Tables,
    delivery: DataFrame,
    prices_df: DataFrame,
    output_dir: str,
    level_pct: float = SERVICE_LEVEL_PCT,
) -> DataFrame:
    """Merge a delivery into the traces and refresh the feature file, models and forecasts.

    The first run copies ``traces`` to ``<output_dir>/traces``. Later deliveries are applied there
    incrementally, rejoining only the changed keys and recomputing only the affected half-hour
    buckets. The merge is idempotent, so an interrupted run can simply be retried. Both models are
    trained on all feature rows and saved. The saved models then score each pool's last day, which
    is excluded from the feature file.
    """
    spark, level_pct = traces.spark, checked_level(level_pct)
    trace_store = TraceStore(spark, f"{output_dir}/traces")
    trace_store.start(traces)
    trace_store.merge(delivery)

    grid = materialize(refresh_grid(trace_store, f"{output_dir}/history"))
    feature_path = build_feature_file(trace_store, output_dir, grid=grid).path
    train_df = with_prices(scan_features(spark, feature_path), prices_df)
    lead_lag_df = features.with_daily_lead_lag(grid, POOL_KEYS)
    last_day_df = features.with_calendar_features(
        lead_lag_df.filter(col(LABEL).isNull())
    )
    boosting_params = boosted.BoostingParams(level_pct=level_pct)
    estimators = {
        "linear": (partial(linear.fit, level_pcts=[level_pct]), linear.predict),
        "boosted": (partial(boosted.fit, settings=boosting_params), boosted.predict),
    }

    def train_and_forecast(model_name: str) -> DataFrame:
        fit, predict = estimators[model_name]
        models_df = storage.write_table(
            fit(train_df, POOL_KEYS), output_dir, f"{model_name}_models"
        )
        loss = avg(pinball_loss(col(LABEL), col("forecast"), level_pct)).alias(
            "train_loss"
        )
        train_metrics_df = (
            predict(models_df, train_df, POOL_KEYS)
            .groupBy(*POOL_KEYS)
            .agg(count("*").alias("n_train"), loss)
        )
        predictions_df = predict(models_df, last_day_df, POOL_KEYS).drop(
            "n_train", "train_loss"
        )
        return predictions_df.join(train_metrics_df, list(POOL_KEYS)).select(
            *POOL_KEYS,
            lit(model_name).alias("model_name"),
            shift_time("bucket_start", DAY_SECONDS).alias("target_bucket"),
            "n_train",
            *LOAD_FEATURES,
            "train_loss",
            "forecast",
        )

    forecasts_df = DataFrame.unionByName(
        *map_concurrently(spark, train_and_forecast, estimators)
    )
    return storage.write_table(forecasts_df, output_dir, "pool_forecasts")


def delivery_to_forecast_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    level_pct: float = SERVICE_LEVEL_PCT,
) -> DataFrame:
    """Merge the delivery into the traces and return next-day peak forecasts per priced pool."""
    tables = Tables(spark, data_dir)
    output_path = storage.resolve_output_folder(spark, output_dir)
    delivery = tables["landed_lines"]
    prices_df = tables["gpu_prices"]
    return run_daily_forecast(tables, delivery, prices_df, output_path, level_pct)

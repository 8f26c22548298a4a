"""Streaming tables built from fleet meter readings and planner forecasts."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from crestcast.functions.clock import BUCKET_SECONDS, DAY_SECONDS, local_day, shift_time
from crestcast.models import linear
from crestcast.operators import capacity, costs
from crestcast.operators.features import LABEL, LOAD_FEATURES, with_calendar_features
from crestcast.operators.relations import explode_rows
from crestcast.plans.forecasting import linear_models
from crestcast.runtime import materialize
from crestcast.schemas import (
    DATE,
    TIMESTAMP,
    LONG,
    DOUBLE,
    SERIES_KEYS,
    STRING,
    build_schema,
)
from crestcast.sources.storage import resolve_output_folder, write_once
from crestcast.sources.stored import KeyedTable
from crestcast.sources.tables import FILES_PER_BATCH, Tables
from crestcast.streaming.live import LiveTable

_BUCKET = [*SERIES_KEYS, "bucket_start"]
_SERIES_DAY = [*SERIES_KEYS, "local_day"]
_OWN_MEASURES = {name: (name, 0) for name in ("util_mean", "util_max", "plan_mean")}

_ALERTS = build_schema(
    cluster_id=LONG,
    gpu_type=STRING,
    first_bucket=TIMESTAMP,
    last_bucket=TIMESTAMP,
    n_buckets=LONG,
    peak_pct=DOUBLE,
)
_DAILY_COSTS = build_schema(
    cluster_id=LONG,
    gpu_type=STRING,
    model_name=STRING,
    local_day=DATE,
    n_buckets=LONG,
    waste=DOUBLE,
    shortage=DOUBLE,
    cost=DOUBLE,
)


def add_offset_values(
    readings: DataFrame, offset_specs: Mapping[str, tuple[str, int]]
) -> DataFrame:
    """Compute lag and lead columns for each time bucket.

    ``offset_specs`` maps each output column to ``(measure, offset in seconds)``, where a positive
    offset is a lead. Each reading is exploded to its target buckets and combined in one aggregation.
    Unlike chained stream-stream joins, this keeps one small state row per bucket and deduplicates
    readings before the shuffle. A value is null until its reading arrives, however late.
    """
    shifts = sorted({offset for _, offset in offset_specs.values()})
    null_value = lit(None).cast(DOUBLE)
    shifted_rows = [
        {
            "bucket_start": shift_time("bucket_start", -shift),
            **{
                name: col(m) if offset == shift else null_value
                for name, (m, offset) in offset_specs.items()
            },
        }
        for shift in shifts
    ]
    exploded_df = readings.select(*SERIES_KEYS, explode_rows(*shifted_rows))
    return exploded_df.groupBy(_BUCKET).agg(
        *(F.max(name).alias(name) for name in offset_specs)
    )


def day_ahead_labels(readings: DataFrame, folder: str) -> LiveTable:
    """Emit a labelled example per reading once its 24-hour lag and lead peaks have arrived."""
    day_offsets = {
        LABEL: ("util_max", DAY_SECONDS),
        "lag_util_max_24h": ("util_max", -DAY_SECONDS),
    }
    offset_specs = {"arrived": ("arrived", 0), **_OWN_MEASURES, **day_offsets}
    examples_df = (
        add_offset_values(readings.withColumn("arrived", lit(1.0)), offset_specs)
        .dropna(subset=["arrived", *day_offsets])
        .drop("arrived")
    )
    table = KeyedTable(
        readings.sparkSession, f"{folder}/examples", examples_df.schema, _BUCKET
    )
    return LiveTable(examples_df, table, table.write)


def peak_scoring(readings: DataFrame, models: DataFrame, folder: str) -> LiveTable:
    """Predict each reading's day-ahead peak with ``linear`` models once its features arrive."""
    offset_specs = {
        **_OWN_MEASURES,
        "queue_mean": ("queue_mean", 0),
        "queue_before": ("queue_mean", -BUCKET_SECONDS),
        "lag_util_max_24h": ("util_max", -DAY_SECONDS),
    }
    features_df = (
        add_offset_values(readings, offset_specs)
        .dropna(subset=list(offset_specs))
        .withColumn("queue_trend", col("queue_mean") - col("queue_before"))
        .select(*_BUCKET, *LOAD_FEATURES)
    )
    schema = features_df.withColumn("forecast", lit(None).cast(DOUBLE)).schema
    table = KeyedTable(
        readings.sparkSession, f"{folder}/peak_forecasts", schema, _BUCKET
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        # State is committed only if the batch is fully consumed, which a join does not guarantee.
        scoring_df = with_calendar_features(materialize(batch_df))
        table.write(linear.predict(models, scoring_df, SERIES_KEYS), label)

    return LiveTable(features_df, table, process_batch)


def saturation_alerts(
    readings: DataFrame, machines: DataFrame, folder: str
) -> LiveTable:
    """Maintain one alert per contiguous interval in which peak usage exceeds a series' capacity.

    New readings are merged into the existing alerts for their series, so a late reading can extend
    an alert or merge two. The alerts table is the only state.
    """
    table = KeyedTable(
        readings.sparkSession, f"{folder}/saturation_alerts", _ALERTS, SERIES_KEYS
    )

    def merge_alerts(intervals_df: DataFrame) -> DataFrame:
        return capacity.merge_bucket_intervals(
            intervals_df, SERIES_KEYS, [F.max("peak_pct").alias("peak_pct")]
        )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with_capacity_df = capacity.filter_with_gpu_capacity(
            batch_df.distinct(), machines, SERIES_KEYS
        )
        saturated_df = with_capacity_df.filter(col("util_max") > col("total_capacity"))
        table.merge(capacity.to_bucket_intervals(saturated_df), label, merge_alerts)

    peaks_df = readings.select(*_BUCKET, "util_max").filter(col("util_max") > 0)
    return LiveTable(peaks_df, table, process_batch)


def forecast_cost(
    forecasts: DataFrame, readings: DataFrame, prices: DataFrame, folder: str
) -> LiveTable:
    """Maintain each planner's waste, shortage and cost per series and local day.

    Effective forecasts and actual peaks are stored by series and day. Each micro-batch upserts the
    affected days and recomputes their costs, so a revision replaces the earlier forecast's
    contribution even after the actual peak has arrived.
    """
    spark = readings.sparkSession
    peaks_df = readings.select(*_BUCKET, "util_max").dropna(subset="util_max")
    day = local_day("bucket_start")
    inputs_df = forecasts.unionByName(peaks_df, allowMissingColumns=True).withColumn(
        "local_day", day
    )
    inputs_table = KeyedTable(
        spark, f"{folder}/forecast_cost_inputs", inputs_df.schema, _SERIES_DAY
    )
    table = KeyedTable(spark, f"{folder}/forecast_cost", _DAILY_COSTS, _SERIES_DAY)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        # Peak rows have a null model_name, so the same rule also deduplicates them.
        inputs_table.merge(batch_df, label, costs.forecasts_in_force)
        updated_df = inputs_table.batch(label)
        scored_df = costs.join_forecasts_to_actuals(
            updated_df.dropna(subset="model_name"), updated_df
        )
        priced_df = costs.with_prices(scored_df, prices).withColumn("local_day", day)
        table.write(
            costs.provisioning_cost(priced_df, [*_SERIES_DAY, "model_name"]), label
        )

    return LiveTable(inputs_df, table, process_batch)


def stream_day_ahead_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Run ``day_ahead_labels`` on the available readings and return the labelled examples."""
    readings = Tables(spark, data_dir).stream("pool_readings", files_per_batch)
    return day_ahead_labels(
        readings, resolve_output_folder(spark, output_dir)
    ).catch_up()


def stream_peak_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Predict the day-ahead peak for each new reading, using models saved on the first run."""
    folder = resolve_output_folder(spark, output_dir)
    fit_models = partial(linear_models, spark, data_dir)
    models = write_once(
        spark, fit_models, folder, "scoring_models", version="first-run"
    )
    readings = Tables(spark, data_dir).stream("pool_readings", files_per_batch)
    return peak_scoring(readings, models, folder).catch_up()


def stream_saturation_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Process new readings and return one alert per interval of peak usage above capacity."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    readings = tables.stream("pool_readings", files_per_batch)
    return saturation_alerts(readings, tables["fleet_machines"], folder).catch_up()


def stream_forecast_cost(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Process new forecasts, revisions and peaks, and return each planner's daily cost."""
    tables = Tables(spark, data_dir)
    streams = (
        tables.stream(name, files_per_batch)
        for name in ("forecast_log", "pool_readings")
    )
    return forecast_cost(
        *streams, tables["gpu_prices"], resolve_output_folder(spark, output_dir)
    ).catch_up()

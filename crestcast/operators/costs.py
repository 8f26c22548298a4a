"""Evaluate forecasts by the cost of their errors.

A *scored* DataFrame has one row per series, model and bucket, with ``actual`` and ``forecast``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, row_number, struct

from crestcast.functions.cost import SERVICE_LEVEL_PCT, error_cost, shortage, waste
from crestcast.operators import series
from crestcast.operators.relations import explode_literals, max_row_per_key
from crestcast.schemas import SERIES_KEYS

FORECAST_KEY = (*SERIES_KEYS, "model_name", "bucket_start")
SERVICE_LEVEL_PCTS = (50, 80, 90, 95, 99)
TIMELINE_BUCKETS = 240

# Round sums to this many decimals when ranking, so that ties do not depend on summation order.
TIE_DECIMALS = 6


def with_prices(df: DataFrame, prices: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``unit_price``, by default dropping unpriced pools.

    The price table is maintained by hand with one row per GPU model, so it is safe to broadcast.
    """
    return df.join(broadcast(prices), "gpu_type", how).select(*df.columns, "unit_price")


def forecasts_in_force(log: DataFrame) -> DataFrame:
    """Return the latest forecast per series, model and bucket, by issue time then arrival order."""
    return max_row_per_key(log, FORECAST_KEY, ["issued_at", "forecast_id"])


def join_forecasts_to_actuals(log: DataFrame, readings: DataFrame) -> DataFrame:
    """Inner join the latest forecasts to the measured peaks on series and bucket."""
    join_keys = [*SERIES_KEYS, "bucket_start"]
    valid_readings = readings.filter(col("util_max").isNotNull())
    return (
        forecasts_in_force(log)
        .join(
            valid_readings.groupBy(join_keys).agg(F.max("util_max").alias("actual")),
            join_keys,
        )
        .select(*FORECAST_KEY, "actual", col("predicted_peak").alias("forecast"))
    )


def error_totals(actual: Column, forecast: Column) -> list[Column]:
    """Return the ``waste`` and ``shortage`` aggregates over rows where ``actual`` is not null."""
    return [
        F.sum(waste(actual, forecast)).alias("waste"),
        F.sum(shortage(actual, forecast)).alias("shortage"),
    ]


def cost_from_error_totals(level_pct: float | Column = SERVICE_LEVEL_PCT) -> Column:
    """Compute ``cost`` from the ``error_totals`` columns and ``unit_price``."""
    totals = col("waste"), col("shortage")
    return error_cost(*totals, col("unit_price"), level_pct).alias("cost")


def provisioning_cost(
    priced_forecasts: DataFrame,
    keys: Sequence[str],
    level_pct: float = SERVICE_LEVEL_PCT,
) -> DataFrame:
    """Compute error totals, cost and coverage per key from scored forecasts with ``unit_price``."""
    actual = col("actual")
    forecast = col("forecast")
    totals = priced_forecasts.groupBy(*keys, "unit_price").agg(
        count("*").alias("n_buckets"),
        *error_totals(actual, forecast),
        avg((actual <= forecast).cast("double")).alias("coverage"),
    )
    return totals.select(
        *keys,
        "n_buckets",
        "unit_price",
        "waste",
        "shortage",
        cost_from_error_totals(level_pct),
        "coverage",
    )


def select_cheapest_model(costs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the lowest-cost model per key from ``provisioning_cost``, breaking ties by name."""
    best = F.min(struct(F.round("cost", TIE_DECIMALS), "model_name", "cost"))
    return costs.groupBy(*keys).agg(
        count("*").alias("n_models"),
        best["model_name"].alias("best_model"),
        best["cost"].alias("best_cost"),
    )


def shortage_timeline(
    scored_forecasts: DataFrame, keys: Sequence[str], n_buckets: int = TIMELINE_BUCKETS
) -> DataFrame:
    """Return the latest ``n_buckets`` per key with shortage and waste, for forecast charts."""
    actual = col("actual")
    forecast = col("forecast")
    return series.series_tail(scored_forecasts, keys, n_buckets).select(
        *keys,
        "bucket_start",
        actual,
        forecast,
        (actual > forecast).alias("is_short"),
        shortage(actual, forecast).alias("shortage"),
        waste(actual, forecast).alias("waste"),
    )


def cost_by_service_level(
    priced_forecasts: DataFrame, level_pcts: Sequence[int] = SERVICE_LEVEL_PCTS
) -> DataFrame:
    """Rank models by cost per GPU type, using the shortage penalty of each service level."""
    rank_window = Window.partitionBy("gpu_type", "level_pct").orderBy(
        F.round("cost", TIE_DECIMALS), "model_name"
    )
    return (
        priced_forecasts.groupBy("gpu_type", "model_name", "unit_price")
        .agg(*error_totals(col("actual"), col("forecast")))
        .withColumn("level_pct", explode_literals(level_pcts))
        .select(
            "gpu_type",
            "model_name",
            "level_pct",
            cost_from_error_totals(col("level_pct")),
        )
        .withColumn("cost_rank", row_number().over(rank_window))
    )


def forecast_headroom(priced_forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Calibrate headroom to the service level on the training split and compare test costs."""
    actual = col("actual")
    forecast = col("forecast")
    split = series.time_split(priced_forecasts, keys).filter(col("n_train") > 0)
    calibrated = series.with_training_quantile(
        split, keys, actual - forecast, SERVICE_LEVEL_PCT, "headroom"
    )

    def sum_error_cost(provisioned: Column) -> Column:
        errors = waste(actual, provisioned), shortage(actual, provisioned)
        return F.sum(error_cost(*errors, col("unit_price")))

    return (
        calibrated.filter("is_test")
        .groupBy(*keys, "n_train")
        .agg(
            count("*").alias("n_test"),
            F.max("headroom").alias("headroom"),
            sum_error_cost(forecast).alias("cost_before"),
            sum_error_cost(forecast + col("headroom")).alias("cost_after"),
        )
    )

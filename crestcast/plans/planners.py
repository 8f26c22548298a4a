"""Cost analysis of the forecasts from the fleet's external planners."""

from pyspark.sql import DataFrame, SparkSession

from crestcast.operators import costs
from crestcast.operators.relations import with_total
from crestcast.runtime import materialize
from crestcast.schemas import CLUSTER_KEYS, SERIES_KEYS
from crestcast.sources.tables import Tables

PLANNER = (*SERIES_KEYS, "model_name")


def _load_scored_forecasts(tables: Tables) -> DataFrame:
    return costs.join_forecasts_to_actuals(
        tables["forecast_log"], tables["pool_readings"]
    )


def _load_priced_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return costs.with_prices(_load_scored_forecasts(tables), tables["gpu_prices"])


def provisioning_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each planner's over- and under-provisioning per series, and the resulting cost."""
    return costs.provisioning_cost(_load_priced_forecasts(spark, data_dir), PLANNER)


def cheapest_model_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest planner per series, with the costs totaled per cluster and fleet-wide."""
    cheapest = materialize(
        costs.select_cheapest_model(provisioning_cost(spark, data_dir), SERIES_KEYS)
    )
    totals = with_total(cheapest, (), "best_cost", "fleet_cost")
    totals = with_total(totals, CLUSTER_KEYS, "best_cost", "cluster_cost")
    return totals.select(*cheapest.columns, "cluster_cost", "fleet_cost")


def shortage_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast peaks for the last 240 scored buckets per series and planner."""
    return costs.shortage_timeline(
        _load_scored_forecasts(Tables(spark, data_dir)), PLANNER
    )


def cost_by_service_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each planner's cost and rank per GPU type and service level."""
    return costs.cost_by_service_level(_load_priced_forecasts(spark, data_dir))


def forecast_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headroom each planner needs for 95% coverage, and what it would have saved."""
    return costs.forecast_headroom(_load_priced_forecasts(spark, data_dir), PLANNER)

"""Forecast a GPU task's queue wait time at submission."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crestcast.functions.cost import SERVICE_LEVEL_PCT
from crestcast.models import linear, shared_linear
from crestcast.operators import queueing
from crestcast.operators.features import CALENDAR_FEATURES
from crestcast.operators.queueing import WAIT_FEATURES
from crestcast.plans.timeline import build_queue_spans
from crestcast.runtime import broadcast_if_small
from crestcast.schemas import POOL_KEYS
from crestcast.sources.tables import Tables


def queue_wait_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each GPU task's wait and submission-time features, split by time into train and test."""
    return queueing.build_wait_examples(build_queue_spans(Tables(spark, data_dir)))


def queue_wait_forecast(
    spark: SparkSession, data_dir: str, level_pct: float = SERVICE_LEVEL_PCT
) -> DataFrame:
    """Forecast each GPU task's wait percentile (95th by default) with one linear model per pool.

    Each model is fitted on all of its pool's training rows, however many partitions they span.
    Forecasts are not clipped, and are null for pools without training rows.
    """
    examples = queue_wait_examples(spark, data_dir)
    train = examples.filter(col("is_train"))
    models = shared_linear.fit(
        train, *POOL_KEYS, level_pct, WAIT_FEATURES, "wait_seconds"
    )
    forecasts = linear.predict(
        broadcast_if_small(models), examples, POOL_KEYS, WAIT_FEATURES, "left"
    )
    return forecasts.select(*examples.drop(*CALENDAR_FEATURES).columns, "forecast")

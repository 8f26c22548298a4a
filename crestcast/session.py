"""SparkSession setup and the default configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from crestcast.runtime import SIZE_SHUFFLES

SQL_DEFAULTS = {
    # The hottest keys are salted. Adaptive execution handles the remaining skew, and these
    # thresholds trigger it much earlier than Spark's defaults would.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    # Use a shuffled hash join if all build partitions are small, to avoid sorting long string keys.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Traces loaded at different times may have different bucket counts.
    "spark.sql.bucketing.coalesceBucketsInJoin.enabled": "true",
    # Sketches are aggregated per pool and day: a few hundred groups, above Spark's default of 128.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Spark's default timestamp encoding has no statistics for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    SIZE_SHUFFLES: "true",
}

# Late readings are never dropped, so streaming state never expires and must be stored off-heap.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Settings that can only be applied when a session is created.
_STARTUP_DEFAULTS = {
    # Clean up unreferenced checkpoints, which would otherwise accumulate in a running stream.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every column expression takes longer than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One feature build or micro-batch generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # No job adds its own JARs, and a per-session class loader would slow every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
}


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``defaults`` that neither the cluster nor the caller has set."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the defaults without overriding existing settings. Jobs never do this implicitly."""
    for key, value in get_unset_defaults(spark, SQL_DEFAULTS | STREAM_DEFAULTS).items():
        spark.conf.set(key, value)
    return spark


def build_session(
    app_name: str = "crestcast", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resources are configured by ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return apply_defaults(
        builder.config(map={**_STARTUP_DEFAULTS, **(settings or {})}).getOrCreate()
    )

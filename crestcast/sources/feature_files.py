"""Read and write the feature table as CSV for downstream jobs and users."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_timestamp

from crestcast.functions.clock import LOCAL_ZONE
from crestcast.schemas import (
    INT,
    DOUBLE,
    POOL_KEYS,
    TABLE_SCHEMAS,
    STRING,
    build_schema,
)
from crestcast.sources.storage import get_overwrite_writer
from crestcast.sources.trace_files import CSV_DIALECT

FEATURE_FILE = "features.csv"

# Local time with its UTC offset, such as 2025-03-03 08:30:00+08:00.
DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ssxxx"

# The columns that follow ``datetime`` and the series keys, in file order.
VALUE_COLUMNS = {
    "util_mean": DOUBLE,
    "util_max": DOUBLE,
    "plan_mean": DOUBLE,
    "queue_trend": DOUBLE,
    "target_util_max_24h": DOUBLE,
    "lag_util_max_24h": DOUBLE,
    "hour_sin": DOUBLE,
    "hour_cos": DOUBLE,
    "day_of_week": INT,
}


def write_features(
    features_df: DataFrame,
    folder: str,
    keys: Sequence[str] = POOL_KEYS,
    zone: str = LOCAL_ZONE,
) -> str:
    """Write ``features.csv`` into ``folder``, in place of an earlier one, and return its path."""
    output_df = features_df.select(
        col("bucket_start").alias("datetime"), *keys, *VALUE_COLUMNS
    )
    writer = get_overwrite_writer(output_df, folder, FEATURE_FILE).options(
        **CSV_DIALECT
    )
    writer.save(
        format="csv", header=True, timeZone=zone, timestampFormat=DATETIME_FORMAT
    )
    return f"{folder}/{FEATURE_FILE}"


def scan_features(
    spark: SparkSession, path: str, keys: Sequence[str] = POOL_KEYS
) -> DataFrame:
    """Read a feature file, failing on a header mismatch or a malformed row.

    The first field is returned both raw (``datetime_text``) and parsed (``bucket_start``).
    """
    key_types = {key: TABLE_SCHEMAS["pool_readings"][key].dataType for key in keys}
    reader = spark.read.schema(
        build_schema(datetime=STRING, **key_types, **VALUE_COLUMNS)
    )
    df = reader.options(**CSV_DIALECT).csv(
        path, header=True, enforceSchema=False, multiLine=True, mode="FAILFAST"
    )
    # Every row has a pool, so a gpu_type that reads as null was written as an empty string.
    return df.fillna({"gpu_type": ""}).select(
        col("datetime").alias("datetime_text"),
        *keys,
        to_timestamp("datetime", DATETIME_FORMAT).alias("bucket_start"),
        *VALUE_COLUMNS,
    )

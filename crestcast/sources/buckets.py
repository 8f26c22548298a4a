"""Trace tables bucketed by join key, so that downstream jobs can join them without a shuffle.

A hot key would skew one bucket and overload a single task. Hot-key rows are therefore written to
a separate partition by many tasks, and a metadata file in the table directory lists those keys.
The directory is self-describing and remains readable as plain Parquet. Spark supports bucketing
only through its catalog, so a table is registered there only while writing or planning a read.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, spark_partition_id, when

from crestcast.operators import skew
from crestcast.operators.skew import Bucketed, null_safe_isin
from crestcast.runtime import estimated_bytes
from crestcast.sources import storage

# Trace kinds that are joined to each other, grouped by join key.
KINDS_BY_JOIN_KEY = {
    "worker_name": ("instances", "sensors"),
    "job_name": ("tasks", "jobs"),
}
BUCKET_KEYS = {kind: key for key, kinds in KINDS_BY_JOIN_KEY.items() for kind in kinds}

# Partition column that separates hot-key rows from the rest.
HOT_KEY_COLUMN = "is_crowded"

_METADATA_FILE = "_BUCKETS.json"
_LEAST_BUCKET_BYTES = 1 << 18
_BUCKET_BYTES = 1 << 27

# The largest power of two below Spark's bucket limit.
_MAX_BUCKETS = 2**16


def choose_bucket_count(spark: SparkSession, *tables: DataFrame) -> int:
    """Choose a bucket count for the largest of ``tables``, at least one per core if size allows.

    The count is a power of two, so tables with different counts can still join without a shuffle.
    """
    n_bytes = max(map(estimated_bytes, tables), default=0)
    usable_cores = min(
        n_bytes // _LEAST_BUCKET_BYTES, spark.sparkContext.defaultParallelism
    )
    min_buckets = max(n_bytes // _BUCKET_BYTES, usable_cores, 1)
    return min(1 << (min_buckets - 1).bit_length(), _MAX_BUCKETS)


def write_bucketed(
    rows: DataFrame,
    folder: str,
    name: str,
    key: str,
    n_buckets: int,
    sample: DataFrame | None,
) -> None:
    """Write ``<name>.parquet`` as one sorted file per bucket, overwriting any previous output.

    This requires one shuffle. Hot keys in the string column ``key`` are detected from ``sample``,
    which can be ``None`` if the table is small enough for a single task.
    """
    spark = rows.sparkSession
    hot_key_rows = [] if sample is None else skew.crowded_keys(sample, [key], 1.0)
    hot_keys = [row[key] for row in hot_key_rows]
    is_hot_key = null_safe_isin(key, hot_keys)
    # Salt the hot keys. All other keys use the same hash that Spark uses to assign buckets.
    salted_hash = when(is_hot_key, F.hash(spark_partition_id(), *rows.columns))
    partition_id = pmod(salted_hash.otherwise(F.hash(key)), n_buckets)
    tagged = rows.withColumns({HOT_KEY_COLUMN: is_hot_key, "task_no": partition_id})
    repartitioned = tagged.repartitionById(n_buckets, "task_no").drop("task_no")
    # The catalog would resolve a relative path against the warehouse directory.
    folder = storage.qualify_path(spark, folder)
    writer = storage.get_overwrite_writer(
        repartitioned, folder, f"{name}.parquet"
    ).format("parquet")
    with _temp_table_name(spark) as table_name:
        writer.partitionBy(HOT_KEY_COLUMN).bucketBy(n_buckets, key).sortBy(
            key
        ).saveAsTable(table_name)
    storage.make_folder(spark, f"{folder}/{name}.parquet/{HOT_KEY_COLUMN}=false")
    metadata = {"key": key, "n_buckets": n_buckets, "crowded": hot_keys}
    storage.write_metadata(spark, f"{folder}/{name}.parquet/{_METADATA_FILE}", metadata)


def read_bucketed(rows: DataFrame, path: str) -> Bucketed | None:
    """Pair the plain scan ``rows`` with a bucketed scan of ``path``, if ``write_bucketed`` wrote it."""
    spark = rows.sparkSession
    metadata = (
        None
        if storage.is_file(spark, path)
        else storage.read_metadata(spark, f"{path}/{_METADATA_FILE}")
    )
    if metadata is None:
        return None
    key = rows.schema[metadata["key"]].name
    n_buckets = int(metadata["n_buckets"])
    location = f"{storage.qualify_path(spark, path)}/{HOT_KEY_COLUMN}=false"
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({rows.schema.toDDL()}) USING parquet CLUSTERED BY ({key}) "
            f"SORTED BY ({key}) INTO {n_buckets} BUCKETS LOCATION {{location}}",
            location=location,
        )
        return Bucketed(rows, spark.table(table_name), key, metadata["crowded"])


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, keeping its files."""
    table_name = f"crestcast_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")

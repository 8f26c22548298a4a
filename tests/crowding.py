"""Skewed test tables, where one hot key has a third of the rows, and partition balance checks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from crestcast.runtime import materialize
from crestcast.schemas import TABLE_SCHEMAS

N_ROWS = 60_000


def skewed_column(hot_key: object, default: Column) -> Column:
    """Return ``hot_key`` for every third ``id`` and ``default`` otherwise."""
    return when(col("id") % 3 == 0, lit(hot_key)).otherwise(default)


def max_key_share(df: DataFrame, *keys: str) -> float:
    """Return the fraction of rows that have the most frequent key."""
    return df.groupBy(*keys).count().agg(F.max("count") / F.sum("count")).first()[0]


def make_keyed_trace(
    spark: SparkSession, table_name: str, with_duplicates: bool = False
) -> DataFrame:
    """Build a trace table with unique keys, or with one row duplicated to fill a third of it."""
    key = skewed_column(0, col("id")) if with_duplicates else col("id")
    columns = [
        (key + 1).cast(field.dataType).alias(field.name)
        for field in TABLE_SCHEMAS[table_name]
    ]
    return spark.range(N_ROWS, numPartitions=48).select(columns)


def assert_balanced_partitions(df: DataFrame, n_rows: int) -> None:
    """Assert that ``df`` has ``n_rows`` rows and every partition holds less than 15% of them."""
    partition_ids = materialize(df).select(spark_partition_id().alias("task"))
    assert partition_ids.count() == n_rows
    assert max_key_share(partition_ids, "task") < 0.15

"""Batch and streaming readers for a folder of Parquet tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from crestcast.operators.skew import Bucketed
from crestcast.runtime import tune_shuffle_partitions
from crestcast.schemas import TABLE_SCHEMAS
from crestcast.sources import buckets
from crestcast.sources.storage import is_file

# Maximum files per micro-batch, so a failure during a backlog reprocesses only one micro-batch.
FILES_PER_BATCH = 1000


class Tables:
    """The input tables in ``folder``, each a file or a folder of files named ``<table>.parquet``.

    Tables are resolved lazily, so the folder only needs to contain those that a job reads.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getitem__(self, table: str) -> DataFrame:
        df = self._scan(table)
        tune_shuffle_partitions(df)
        return df

    def join_side(self, table: str) -> DataFrame | Bucketed:
        """Read a table as a join input for ``operators.runs``, using its bucketing if available."""
        df = self[table]
        return self._buckets(df, table) or df

    def _scan(self, table: str) -> DataFrame:
        df = self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(
            f"{self.folder}/{table}.parquet"
        )
        return df.drop(buckets.HOT_KEY_COLUMN)

    def _buckets(self, df: DataFrame, table: str) -> Bucketed | None:
        return buckets.read_bucketed(df, f"{self.folder}/{table}.parquet")

    def stream(self, table: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read a table as a stream, with at most ``files_per_batch`` files per micro-batch."""
        tune_shuffle_partitions(self._scan(table))
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[table])
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
        path = f"{self.folder}/{table}.parquet"
        # The streaming file source accepts a single file only if its path is a glob pattern.
        df = reader.parquet(
            f"{path[:-1]}[{path[-1]}]" if is_file(self.spark, path) else path
        )
        return df.drop(buckets.HOT_KEY_COLUMN)


def build_price_table(spark: SparkSession, prices: Mapping[str, float]) -> DataFrame:
    """Build a ``gpu_prices`` table from a mapping of pool to unit price."""
    rows = [(pool, float(price)) for pool, price in prices.items()]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["gpu_prices"])

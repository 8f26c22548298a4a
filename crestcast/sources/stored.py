"""Parquet tables written in labelled batches, for incremental jobs and streaming sinks.

Each batch goes to a new numbered folder and is committed once Spark writes its ``_SUCCESS`` marker.
Partial writes are therefore invisible, writes are idempotent per label, and write cost scales with
batch size rather than table size. Concurrent writers are not supported.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import LongType, StructField, StructType

from crestcast.operators.skew import null_safe_isin, is_broadcastable, salted_join
from crestcast.runtime import build_key_filter, materialize
from crestcast.sources import storage

SNAPSHOT_LABEL = "snapshot"
BATCHES_PER_SNAPSHOT = 16
FOLDERS_PER_MERGE = 4

# Maximum lookup values pushed down to the Parquet reader, and the row group size for data skipping.
MOST_LOOKUPS = 2000
ROWS_PER_GROUP = 10_000

_LABEL = re.compile(r"[A-Za-z0-9_.-]+")
_MERGED = re.compile(r"merged~(?P<tier>\d+)~(?P<first>\d+)")
_DIGITS = 8

# Lookup keys: a DataFrame of keys, or a filter from ``build_key_filter`` shared across lookups.
Keys = DataFrame | Callable[[DataFrame], DataFrame]


class BatchLog:
    """An append-only table."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def has(self, label: str) -> bool:
        """Return whether batch ``label`` has been committed."""
        return bool(self._finished(_validate_label(label)))

    def write(self, rows: DataFrame, label: str) -> None:
        """Append ``rows`` as batch ``label``, unless that batch is already committed."""
        if not self.has(label):
            self._write(rows, label)

    def batch(self, label: str) -> DataFrame:
        """Return the rows written by batch ``label``."""
        return self._scan(self._finished(_validate_label(label)))

    def labels(self) -> list[str]:
        """Return the labels of the committed batches, oldest first."""
        return [
            label
            for label in map(_parse_label, self._finished())
            if _is_batch_label(label)
        ]

    def read(self) -> DataFrame:
        """Read the table's current contents. Later batches do not affect the returned DataFrame."""
        return self._scan(self._finished())

    def after(self, n_batches: int) -> DataFrame:
        """Return the rows written after the first ``n_batches`` batches."""
        folders = [
            folder
            for folder in self._finished()
            if _is_batch_label(_parse_label(folder))
        ]
        return self._scan(folders[n_batches:])

    def is_empty(self) -> bool:
        """Return whether the table has no committed batches."""
        return not any(map(self._is_finished, self._folders()))

    def _folders(self, label: str = "*") -> list[str]:
        return storage.glob_names(
            self.spark, f"{self.path}/{'[0-9]' * _DIGITS}-{label}"
        )

    def _is_finished(self, folder: str) -> bool:
        return storage.is_finished(self.spark, f"{self.path}/{folder}")

    def _finished(self, label: str = "*") -> list[str]:
        return list(filter(self._is_finished, self._folders(label)))

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema).limit(0)
        paths = [f"{self.path}/{folder}" for folder in folders]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, rows: DataFrame, label: str) -> None:
        sequence_no = 1 + max(
            (int(folder[:_DIGITS]) for folder in self._folders()), default=0
        )
        writer = self._writer(rows.select(*self.schema.names))
        writer.parquet(f"{self.path}/{sequence_no:0{_DIGITS}}-{label}")

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write


class PartitionedLog(BatchLog):
    """An append-only table partitioned and compacted for efficient lookups by each new batch.

    Rows are partitioned by ``partition``, a low-cardinality number such as a day or a hash bucket.
    Before each append, every ``FOLDERS_PER_MERGE`` folders of one tier are compacted into a single
    folder of the next tier. The number of folders to read and the write amplification both grow
    logarithmically with the number of batches.

    With a ``lookup`` column, files are sorted by it and split into small row groups, each with a
    Bloom filter. A small batch then reads only the row groups that contain one of its values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition: Column,
        lookup: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.partition = partition.cast("long").alias("part")
        self.lookup = lookup

    def write(self, rows: DataFrame, label: str) -> None:
        """Compact if needed and append ``rows``, unless batch ``label`` is already committed."""
        if self.has(label):
            return
        while (
            len(latest_folders := self._live()[-FOLDERS_PER_MERGE:])
            == FOLDERS_PER_MERGE
        ):
            tiers, starts = zip(*map(_parse_tier_and_start, latest_folders))
            if len(set(tiers)) > 1:
                break
            self._write(
                self._scan(latest_folders), f"merged~{tiers[0] + 1}~{starts[0]}"
            )
        self._write(rows, label)

    def read(
        self, partitions_of: DataFrame | None = None, before: str | None = None
    ) -> DataFrame:
        """Read the table, optionally pruned to the partition and lookup values in ``partitions_of``.

        Pruning may return a superset of the matching rows. ``before`` is the label of the
        in-progress batch, which is excluded even if it is already committed.
        """
        folders = [folder for folder in self._live() if _parse_label(folder) != before]
        if partitions_of is None:
            return self._scan(folders)
        if self.lookup is not None:
            keys_df = partitions_of.select(self.partition, self.lookup).distinct()
            if len(key_rows := keys_df.take(MOST_LOOKUPS + 1)) <= MOST_LOOKUPS:
                matches_key = null_safe_isin(
                    self.lookup, [value for _, value in key_rows]
                )
                return self._scan(folders, list({part for part, _ in key_rows})).filter(
                    matches_key
                )
        partition_rows = partitions_of.select(self.partition).distinct().collect()
        return self._scan(folders, [row.part for row in partition_rows])

    def _live(self) -> list[str]:
        active = []
        for folder in reversed(self._folders()):
            is_compacted = (
                active and int(folder[:_DIGITS]) >= _parse_tier_and_start(active[-1])[1]
            )
            if not is_compacted and self._is_finished(folder):
                active.append(folder)
        return active[::-1]

    def _scan(
        self, folders: Sequence[str], partitions: Sequence[int] | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(
            StructType([*self.schema, StructField("part", LongType())])
        )
        scans = [reader.parquet(f"{self.path}/{folder}") for folder in folders]
        if partitions is not None:
            scans = [scan.filter(col("part").isin(partitions)) for scan in scans]
        return reduce(
            DataFrame.union, (scan.drop("part") for scan in scans), super()._scan([])
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        # Unlike a repartition, a rebalance splits a skewed partition across several tasks.
        rebalanced_df = rows.select("*", self.partition).hint("rebalance", "part")
        if self.lookup is None:
            return rebalanced_df.write.partitionBy("part")
        parquet_options = {
            "parquet.block.row.count.limit": ROWS_PER_GROUP,
            f"parquet.bloom.filter.enabled#{self.lookup}": True,
            f"parquet.bloom.filter.expected.ndv#{self.lookup}": ROWS_PER_GROUP,
            f"parquet.bloom.filter.fpp#{self.lookup}": 0.01 / MOST_LOOKUPS,
        }
        sorted_df = rebalanced_df.sortWithinPartitions("part", self.lookup)
        return sorted_df.write.options(**parquet_options).partitionBy("part")


class KeyedTable(BatchLog):
    """An upsert table: each batch replaces all existing rows for the keys it contains.

    A key may have any number of rows, and a row with a null key column is never replaced. A full
    snapshot is written every ``BATCHES_PER_SNAPSHOT`` batches, after which ``read`` skips older
    folders. Snapshots are sorted by the last key column first, so if that is a time column, lookups
    of recent keys scan little data.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)

    def write(self, rows: DataFrame, label: str) -> None:
        """Upsert ``rows`` as batch ``label``, unless that batch is already committed."""
        super().write(rows, label)
        if len(self._since_snapshot()) > BATCHES_PER_SNAPSHOT:
            self._write(self.read().orderBy(self.keys[::-1]), SNAPSHOT_LABEL)

    def merge(
        self,
        rows: DataFrame,
        label: str,
        combine: Callable[[DataFrame], DataFrame],
        prefetched_df: DataFrame | None = None,
    ) -> None:
        """Union ``rows`` with the existing rows for their keys, apply ``combine``, and upsert.

        To avoid a table scan, pass those existing rows, or a superset, as ``prefetched_df``.
        """
        if self.has(label):
            return
        if not self.is_empty():
            rows = materialize(rows)
            if prefetched_df is None:
                existing_df = self.read(keys_of=rows)
            else:
                existing_df = build_key_filter(rows, self.keys)(prefetched_df)
            rows = rows.unionByName(existing_df, allowMissingColumns=True)
        self.write(combine(rows), label)

    def read(
        self, keys_of: Keys | None = None, skip_first_batch: bool = False
    ) -> DataFrame:
        """Read the current rows, optionally filtered on the key columns present in ``keys_of``.

        ``skip_first_batch`` is safe only if later batches have written all the requested keys.
        """
        skipped = self._finished()[:1] if skip_first_batch else []
        folders = [folder for folder in self._since_snapshot() if folder not in skipped]
        scans = [self._scan([folder]) for folder in folders] or [self._scan([])]
        if isinstance(keys_of, DataFrame):
            keys_of = build_key_filter(
                keys_of, [key for key in self.keys if key in keys_of.columns]
            )
        if keys_of is not None:
            scans = list(map(keys_of, scans))
        if len(scans) == 1:
            return scans[0]
        base_df, *batch_dfs = (
            df.withColumn("batch_no", lit(i)) for i, df in enumerate(scans)
        )
        changes_df = reduce(DataFrame.union, batch_dfs)
        latest_batch_df = changes_df.groupBy(*self.keys).agg(
            F.max("batch_no").alias("newest")
        )
        versions_df = base_df.union(changes_df)
        if keys_of is not None and not is_broadcastable(latest_batch_df):
            # The join samples its left side first, so materialize it to avoid a second full scan.
            versions_df = materialize(versions_df)
        joined_df = salted_join(
            versions_df, latest_batch_df, self.keys, "left", right_is_unique=True
        )
        is_current = col("batch_no") == coalesce("newest", "batch_no")
        return joined_df.filter(is_current).select(*self.schema.names)

    def with_replaced_rows(self) -> DataFrame:
        """Return current and some superseded rows as a plain scan, for filtering on any column."""
        return self._scan(self._since_snapshot())

    def _since_snapshot(self) -> list[str]:
        active = []
        for folder in filter(self._is_finished, reversed(self._folders())):
            active.append(folder)
            if _parse_label(folder) == SNAPSHOT_LABEL:
                break
        return active[::-1]


class PendingChanges(NamedTuple):
    """The unprocessed ``rows`` of each source and the batch label to write them under."""

    label: str
    rows: list[DataFrame]
    is_first: bool


def get_pending_changes(table: BatchLog, *sources: BatchLog) -> PendingChanges | None:
    """Return the changes in ``sources`` not yet applied to ``table``, or None if it is up to date.

    Every batch in ``table`` must use a label from this function, because the label encodes the
    number of batches processed from each source.
    """
    label = "-".join(["after", *(str(len(source.labels())) for source in sources)])
    committed = table.labels()
    if label in committed:
        return None
    offsets = (
        map(int, committed[-1].split("-")[1:]) if committed else [0] * len(sources)
    )
    return PendingChanges(
        label, [source.after(n) for source, n in zip(sources, offsets)], not committed
    )


def generate_batch_label() -> str:
    """Return a unique label, so the batch is never skipped as already committed."""
    return uuid.uuid4().hex


def _parse_label(folder: str) -> str:
    return folder.partition("-")[2]


def _parse_tier_and_start(folder: str) -> tuple[int, int]:
    """Return a folder's compaction tier and the first sequence number it covers."""
    if match := _MERGED.fullmatch(_parse_label(folder)):
        return int(match["tier"]), int(match["first"])
    return 0, int(folder[:_DIGITS])


def _is_batch_label(label: str) -> bool:
    return bool(_LABEL.fullmatch(label)) and label != SNAPSHOT_LABEL


def _validate_label(label: str) -> str:
    if not _is_batch_label(label):
        raise ValueError(
            f"{label!r} cannot name a batch: use letters, digits, '_', '.' and '-'"
        )
    return label

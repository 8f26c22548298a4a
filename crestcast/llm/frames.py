"""DataFrame utilities shared by the corpus operators."""

import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    sha2,
    transform,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from crestcast.llm.texts import chunk_bounds
from crestcast.runtime import configured, reduce_partitions
from crestcast.sources.storage import (
    ScratchFolder,
    is_finished,
    glob_names,
    resolve_output_folder,
)

Value = TypeVar("Value")

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def staged(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Compute ``rows`` once, into a new Parquet table, by default under ``spark.checkpoint.dir``.

    Like a checkpoint, the table outlives any executor. It is also compressed, its readers can prune
    columns, and Spark may drop the shuffle files behind it as soon as it is written.
    """
    spark = rows.sparkSession
    path = resolve_output_folder(spark, path)
    with configured(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def stage_narrow_table(rows: DataFrame) -> DataFrame:
    """Stage a table of IDs and counts in fewer partitions, as it is much smaller than the text."""
    return staged(reduce_partitions(rows))


class IterationStager:
    """Tracks the narrow tables staged by an iterative algorithm to keep scratch space bounded."""

    def __init__(self):
        self._folders: dict[DataFrame, ScratchFolder] = {}

    def stage(self, rows: DataFrame) -> DataFrame:
        """Stage ``rows`` like ``stage_narrow_table`` and track the table for later cleanup."""
        folder = ScratchFolder(rows.sparkSession)
        table = staged(reduce_partitions(rows), folder.path)
        self._folders[table] = folder
        return table

    def keep_only(self, *tables: DataFrame) -> None:
        """Delete all tracked tables except ``tables``. Later tables never need them for recovery."""
        for table in self._folders.keys() - set(tables):
            self._folders.pop(table).remove()


def load_or_build_table(
    spark: SparkSession, build: Callable[[], DataFrame], folder: str, version: str
) -> DataFrame:
    """Load this ``version`` of a table from ``folder``, or build it if no completed write exists.

    Each attempt writes to its own subfolder, so files are never overwritten during a read.
    """
    for attempt in glob_names(spark, f"{folder}/{version}-*"):
        if is_finished(spark, f"{folder}/{attempt}"):
            return spark.read.parquet(f"{folder}/{attempt}")
    return staged(build(), f"{folder}/{version}-{uuid.uuid4().hex}")


def document_key() -> Column:
    """Return ``doc_key``, which identifies and orders documents by ID (nulls last) and text hash."""
    return F.struct(
        col("doc_id").isNull().alias("is_unnamed"),
        col("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ).alias("doc_key")


def text_key() -> Column:
    """Return ``text_key``, a SHA-256 join key for results that depend only on the text."""
    return unhex(sha2(text_or_empty(), 256)).alias("text_key")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def wrap_columns(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest the input columns in a ``doc`` struct to avoid name collisions, and add ``columns``."""
    return docs.select(F.struct("*").alias("doc"), *columns)


def unwrap_columns(rows: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns nested by ``wrap_columns``, adding or overwriting with ``results``."""
    names = rows.schema["doc"].dataType.names
    input_columns = {name.lower(): col("doc")[name].alias(name) for name in names}
    columns = input_columns | {
        name: column.alias(name) for name, column in results.items()
    }
    return rows.select(*columns.values())


def expand_struct(docs: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluating it once per row."""
    df = wrap_columns(docs, struct.alias("result"))
    names = df.schema["result"].dataType.names
    return unwrap_columns(df, **{name: col("result")[name] for name in names})


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return transform(array(value), lambda x: body(x))[0]


def apply_text_udf(
    func: Callable[..., Sequence[Sequence]], schema: str, *extra_cols: Column
) -> Column:
    """Apply ``func`` to ``text`` and ``extra_cols`` as an Arrow UDF returning a ``schema`` struct.

    ``func`` receives about a megabyte of complete texts as UTF-8 bytes (empty for nulls) and a list
    of values for each extra column. It must return one sequence per struct field.
    """
    spark_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(spark_type))

    def compute_batch(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).to_numpy()
        results = [pa.array([], pa.struct(fields))]
        for start, end in chunk_bounds(sizes):
            values = func(
                *(column[start:end].to_pylist() for column in (texts, *extra_arrays))
            )
            arrays = [
                pa.array(value, field.type) for value, field in zip(values, fields)
            ]
            results.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so the optimizer cannot inline it into a filter and run it twice.
    udf = arrow_udf(compute_batch, spark_type).asNondeterministic()
    return udf(text_or_empty().cast("binary"), *extra_cols)


def cache_per_worker(
    spark: SparkSession, build: Callable[[], Value]
) -> Callable[[], Value]:
    """Broadcast ``build``. Each Python worker calls it once and caches the result across tasks."""
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get_or_build() -> Value:
        cache = broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["build"])()
            del cache["build"]
        return cache["value"]

    return get_or_build


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Rebatch data sorted by an integer key, splitting at the first key change after ``min_rows``."""
    buffer, n_buffered, last_key = [], 0, None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        key_starts = np.flatnonzero(np.r_[keys[0] != last_key, keys[1:] != keys[:-1]])
        start, last_key = 0, keys[-1]
        while (
            idx := np.searchsorted(key_starts, start + max(min_rows - n_buffered, 0))
        ) < len(key_starts):
            yield pa.concat_batches([*buffer, batch[start : key_starts[idx]]])
            buffer, n_buffered, start = [], 0, key_starts[idx]
        buffer.append(batch[start:])
        n_buffered += len(batch) - start
    if n_buffered:
        yield pa.concat_batches(buffer)

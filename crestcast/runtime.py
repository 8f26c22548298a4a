"""Spark execution helpers: checkpointing, broadcasts, partition sizing and concurrent actions."""

import operator
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, struct, to_json

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SIZE_SHUFFLES = "spark.crestcast.sizeShuffles"
BROADCAST_BYTES = 32 * 1024 * 1024
_CONCURRENT_JOBS = 8

# Compressed input expands severalfold as it is joined and converted to events.
INPUT_BYTES_PER_TASK = 64 * 1024 * 1024
_CHOSEN_PARTITIONS = "spark.sql.shuffle.partitions"
_SIZED_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Above this limit, tracking shuffle blocks costs more than letting tasks spill.
_MOST_SIZED_PARTITIONS = 100_000

_PARTITIONS_PER_LIGHT_TASK = 16

Item = TypeVar("Item")
Result = TypeVar("Result")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    overrides = {
        key: value for key, value in settings.items() if value != previous[key]
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in overrides:
            if previous[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous[key])


def get_checkpoint_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may do without the setting. On a cluster a machine's temporary folder
    would be invisible to the other machines and lost with its own.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        shared_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if shared_dir is None and not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor reaches"
            )
        context.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="crestcast-"))
    return context.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so the result survives executor loss."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and collect aggregate metrics in the same pass, without an extra job."""
    observed, observation = observe_metrics(rows, **metrics)
    return materialize(observed), observation.get


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Return ``rows`` with named metrics attached, and the observation its first action populates."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        ),
        observation,
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a join side and add a broadcast hint if its measured size is small enough.

    Otherwise Spark learns a derived table's size only after it has started shuffling the large
    side too. A table larger than ``BROADCAST_BYTES`` is returned without a hint, for a shuffle join.
    """
    materialized, can_broadcast = materialize_and_check_size(rows)
    return broadcast(materialized) if can_broadcast else materialized


def materialize_and_check_size(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized join side and whether it is small enough to broadcast."""
    size_bytes = F.sum(octet_length(to_json(struct(*rows.columns))))
    materialized, metrics = materialize_with_metrics(rows, size=size_bytes)
    return materialized, (metrics["size"] or 0) <= BROADCAST_BYTES


def build_key_filter(
    rows: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that semi-joins a large table to the keys in ``rows``.

    A small key set is broadcast to avoid a shuffle. Date and timestamp keys also get a range
    predicate, which lets the Parquet reader skip history that a recent batch cannot affect.
    """
    distinct_keys = broadcast_if_small(rows.select(*keys).distinct())
    in_range = lit(True)
    for key in (
        name for name, dtype in distinct_keys.dtypes if dtype in ("date", "timestamp")
    ):
        lower, upper = distinct_keys.agg(F.min(key), F.max(key)).toArrow().columns
        in_range &= col(key).between(lower[0].as_py(), upper[0].as_py())

    def filter_by_keys(table: DataFrame) -> DataFrame:
        return (
            table.filter(in_range)
            .join(distinct_keys, list(keys), "left_semi")
            .select(*table.columns)
        )

    return filter_by_keys


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate (the file size for a scan) without reading any rows."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def tune_shuffle_partitions(table: DataFrame) -> None:
    """Raise the session's shuffle partition count to suit ``table``, unless it was set explicitly.

    Adaptive execution coalesces small partitions but never adds more when there are too few. The
    session is modified only if it opts in through ``SIZE_SHUFFLES``.
    """
    spark = table.sparkSession
    is_enabled = spark.conf.get(SIZE_SHUFFLES, None) == "true"
    if is_enabled and spark.conf.get(_CHOSEN_PARTITIONS, None) is None:
        n_partitions = min(
            estimated_bytes(table) // INPUT_BYTES_PER_TASK, _MOST_SIZED_PARTITIONS
        )
        spark.conf.set(_SIZED_PARTITIONS, max(n_partitions, get_parallelism(spark)))


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count: the larger of the shuffle partition count and the core count."""
    n_partitions = spark.conf.get(_CHOSEN_PARTITIONS, None) or spark.conf.get(
        _SIZED_PARTITIONS, None
    )
    if n_partitions is None and not _is_local(spark):
        # Executors may not have registered yet, so use Spark's default as a lower bound.
        n_partitions = spark.conf.get(_CHOSEN_PARTITIONS)
    return max(int(n_partitions or 0), spark.sparkContext.defaultParallelism)


def reduce_partitions(rows: DataFrame) -> DataFrame:
    """Coalesce a table that is much smaller than the input, such as its IDs, to fewer partitions.

    Shuffles are sized for the full input and would split such a table into many tiny partitions.
    """
    spark = rows.sparkSession
    n_tasks = get_parallelism(spark) // _PARTITIONS_PER_LIGHT_TASK
    return rows.coalesce(max(n_tasks, spark.sparkContext.defaultParallelism))


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark job per item concurrently, so small jobs don't leave cores idle."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run different steps via ``map_concurrently``, such as a small job while planning another."""
    return map_concurrently(spark, operator.call, steps)

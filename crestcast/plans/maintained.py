"""Incremental maintenance of the trace joins and the pool time series derived from them.

A delivery updates only a few keys, so only the affected workers or jobs are rejoined. The delta
against their stored rows is written to a change log as rows with signed counts. The log is merged
into the materialized join, and converted to events to update the affected half-hour buckets.

Each table's labels record how many source batches it has processed. An interrupted refresh can
therefore resume where it stopped, regardless of which deliveries have arrived since.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from crestcast.operators import events, runs
from crestcast.operators.runs import MEASURES, TASK_KEY
from crestcast.operators.skew import (
    COPIES,
    folded,
    negate_counts,
    consolidate_counts,
    expand_copies,
)
from crestcast.plans.incremental import PoolGridTable, TraceStore, iter_id_batches
from crestcast.runtime import build_key_filter, materialize, map_concurrently
from crestcast.schemas import LONG, DOUBLE, STRING, build_schema
from crestcast.sources import storage
from crestcast.sources.stored import BatchLog, KeyedTable, Keys, get_pending_changes
from crestcast.sources.tables import Tables

DELIVERY_BATCHES = 2


class MaterializedJoin(ABC):
    """A materialized join of the ``KINDS`` traces that refreshes all rows of a ``KEY`` together.

    Both ``rows`` and ``changes`` collapse duplicates into a count column. A deleted row is stored
    as a tombstone with a count of zero.
    """

    NAME: str
    KINDS: tuple[str, ...]
    KEY: str
    SCHEMA: StructType

    def __init__(self, traces: TraceStore, folder: str):
        self.traces = traces
        schema = StructType([*self.SCHEMA, *build_schema(**{COPIES: LONG})])
        self.rows = KeyedTable(
            traces.spark, f"{folder}/{self.NAME}", schema, [self.KEY]
        )
        self.changes = BatchLog(traces.spark, f"{folder}/{self.NAME}_changes", schema)

    def refresh(self) -> None:
        """Refresh from the traces: in full on the initial load, then only for changed keys."""
        self._apply_changes()
        pending = get_pending_changes(self.rows, *map(self.traces.table, self.KINDS))
        if pending is None:
            return
        if pending.is_first:
            full_traces = (self.traces[f"trace_{kind}"] for kind in self.KINDS)
            self.rows.write(self._join(*full_traces), pending.label)
            return
        key_filter = build_key_filter(self._reached(*pending.rows).dropna(), [self.KEY])
        recomputed = self._join(*self._inputs_of(key_filter))
        stale = materialize(self.rows.read(keys_of=key_filter))
        self.changes.write(
            consolidate_counts(recomputed.unionByName(negate_counts(stale))),
            pending.label,
        )
        self._apply_changes(stale)

    def read(self, fold_copies: bool = False) -> DataFrame:
        """Return the current join result, including duplicates."""
        rows = self.rows.read().filter(col(COPIES) > 0)
        return rows if fold_copies else expand_copies(rows)

    def net_change(self) -> DataFrame:
        """Return distinct rows whose initial and current counts differ (``n_before``, ``n_after``)."""
        delta = materialize(consolidate_counts(self.changes.read()))
        # A change rewrites all rows of its key, so the initial batch can be skipped.
        rewritten = self.rows.read(keys_of=delta, skip_first_batch=True)
        current = rewritten.withColumn("n_after", col(COPIES))
        inverse_delta = negate_counts(delta).withColumn("n_after", lit(0))
        counts = F.sum(COPIES).alias("n_before"), F.sum("n_after").alias("n_after")
        compared = (
            current.unionByName(inverse_delta).groupBy(*self.SCHEMA.names).agg(*counts)
        )
        return compared.filter(col("n_before") != col("n_after"))

    def _apply_changes(self, existing_rows: DataFrame | None = None) -> None:
        def combine_counts(rows: DataFrame) -> DataFrame:
            return folded(rows.filter(col(COPIES) != 0))

        for label in self.changes.labels()[-1:]:
            self.rows.merge(
                self.changes.batch(label), label, combine_counts, existing_rows
            )

    def _current(self, keys: Keys, *kinds: str) -> list[DataFrame]:
        """Return the current rows for ``keys`` from each of the given trace tables."""

        def read_matching_rows(kind: str) -> DataFrame:
            return materialize(self.traces.table(kind).read(keys_of=keys))

        return map_concurrently(self.traces.spark, read_matching_rows, kinds)

    @abstractmethod
    def _join(self, *traces: DataFrame) -> DataFrame:
        """Join one table per trace kind, collapsing duplicates into counts."""

    @abstractmethod
    def _reached(self, *updates: DataFrame) -> DataFrame:
        """Return the ``KEY`` values that may be affected by the updates to each trace kind."""

    @abstractmethod
    def _inputs_of(self, keys: Keys) -> list[DataFrame]:
        """Return the join inputs, one per trace kind, that produce exactly the rows for ``keys``."""


class RunTable(MaterializedJoin):
    """Materialized ``runs.gpu_runs``, keyed by worker. A task update affects all its workers."""

    NAME, KINDS, KEY = "gpu_runs", ("instances", "sensors", "tasks"), "worker_name"
    SCHEMA = build_schema(
        **dict.fromkeys((*TASK_KEY, "worker_name", "machine", "gpu_type"), STRING),
        **dict.fromkeys(("start_time", "end_time", "plan_gpu", *MEASURES), DOUBLE),
    )

    def _join(self, *traces: DataFrame) -> DataFrame:
        return runs.gpu_runs(*traces, fold_copies=True, measures=MEASURES)

    def _reached(self, *updates: DataFrame) -> DataFrame:
        instances, sensors, tasks = updates
        task_instances = build_key_filter(tasks, TASK_KEY)(
            self.traces.table("instances").with_replaced_rows()
        )
        instance_keys, sensor_keys, task_worker_keys = (
            rows.select(self.KEY) for rows in (instances, sensors, task_instances)
        )
        return instance_keys.union(sensor_keys).union(task_worker_keys)

    def _inputs_of(self, keys: Keys) -> list[DataFrame]:
        instances, sensors = self._current(keys, "instances", "sensors")
        return [instances, sensors, *self._current(instances, "tasks")]


class SpanTable(MaterializedJoin):
    """Materialized ``runs.queue_spans``, keyed by job."""

    NAME, KINDS, KEY = "queue_spans", ("tasks", "jobs"), "job_name"
    SCHEMA = build_schema(
        **dict.fromkeys((*TASK_KEY, "gpu_type"), STRING),
        **dict.fromkeys(
            ("plan_gpu", "submit_time", "start_time", "wait_seconds"), DOUBLE
        ),
    )

    def _join(self, *traces: DataFrame) -> DataFrame:
        return runs.queue_spans(*traces, fold_copies=True)

    def _reached(self, *updates: DataFrame) -> DataFrame:
        return DataFrame.union(*(rows.select(self.KEY) for rows in updates))

    def _inputs_of(self, keys: Keys) -> list[DataFrame]:
        return self._current(keys, *self.KINDS)


def refresh_grid(traces: TraceStore, folder: str) -> DataFrame:
    """Refresh the ``features.pool_grid`` in ``folder`` from the stored traces and return it.

    After the initial load, only half-hour buckets with a changed run or queue span are recomputed.
    """
    join_tables = RunTable(traces, folder), SpanTable(traces, folder)
    map_concurrently(traces.spark, MaterializedJoin.refresh, join_tables)
    grid = PoolGridTable(traces.spark, folder)
    grid.resume()
    if pending := get_pending_changes(
        grid.events, *(table.changes for table in join_tables)
    ):
        changes = (
            [table.read(fold_copies=True) for table in join_tables]
            if pending.is_first
            else pending.rows
        )
        grid.apply(events.event_timeline(*changes), pending.label)
    return grid.read()


def delivery_run_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = DELIVERY_BATCHES,
) -> DataFrame:
    """Return the GPU runs a delivery inserts, updates or deletes, with counts before and after.

    The run table is initialized from the traces, then the delivered lines are applied in batches
    by ascending ID. An updated run appears with both its old and its new values. The result does
    not depend on batch boundaries, and an interrupted job resumes given the same ``output_dir``.
    """
    tables = Tables(spark, data_dir)
    folder = storage.resolve_output_folder(spark, output_dir)
    traces = TraceStore(spark, f"{folder}/traces", RunTable.KINDS)
    traces.start(tables)
    run_table = RunTable(traces, folder)
    run_table.refresh()
    for _, lines in iter_id_batches(tables["landed_lines"], "line_id", n_batches):
        traces.merge(lines)
        run_table.refresh()
    return run_table.net_change()

"""Tables that are updated incrementally, batch by batch, instead of being rebuilt.

Every batch has a label and reapplying a label is a no-op, so an interrupted job can recover by
replaying the same batches.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    exists,
    floor,
    lit,
    struct,
    unix_seconds,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from crestcast.functions.clock import DAY_SECONDS, floor_to_bucket
from crestcast.operators import audit, events, features, runs
from crestcast.operators.costs import FORECAST_KEY, forecasts_in_force
from crestcast.operators.events import POOL_BUCKET
from crestcast.operators.relations import max_row_per_key
from crestcast.operators.skew import (
    COPIES,
    row_multiplicity,
    negate_counts,
    consolidate_counts,
)
from crestcast.plans.timeline import build_event_timeline, build_queue_spans
from crestcast.runtime import build_key_filter, materialize, map_concurrently
from crestcast.schemas import (
    TIMESTAMP,
    INT,
    LONG,
    DOUBLE,
    TABLE_SCHEMAS,
    STRING,
    TRACE_SCHEMAS,
    build_schema,
)
from crestcast.sources import storage, trace_files
from crestcast.sources.stored import BatchLog, KeyedTable, PartitionedLog
from crestcast.sources.tables import Tables

# Runs that ended within this many days of the trace's end are loaded after the historical backfill.
RECENT_DAYS = 7
FORECAST_BATCHES = 2


class InstanceTable:
    """Stores the latest record per worker as deliveries close open runs and add new ones."""

    _SCHEMA = StructType(
        [*TRACE_SCHEMAS["instances"], *build_schema(delivery=STRING, outcome=STRING)]
    )
    _SET_ASIDE = build_schema(line_id=LONG, line_text=STRING, reason=STRING)
    _UNNAMED = "no_worker_name"

    def __init__(self, spark: SparkSession, folder: str):
        self.rows = KeyedTable(
            spark, f"{folder}/instances", self._SCHEMA, ["worker_name"]
        )
        self.set_aside = BatchLog(
            spark, f"{folder}/instances_set_aside", self._SET_ASIDE
        )

    def start(self, instances: DataFrame) -> None:
        """Seed an empty table with each worker's latest row by end time, quarantining null keys."""
        if not self.rows.is_empty():
            return
        has_worker_name = col("worker_name").isNotNull()
        null_lit = lit(None)
        null_key_df = instances.filter(~has_worker_name).select(
            null_lit.cast(LONG).alias("line_id"),
            trace_files.to_csv_line().alias("line_text"),
            lit(self._UNNAMED).alias("reason"),
        )
        self.set_aside.write(null_key_df, "start")
        latest_df = max_row_per_key(
            instances.filter(has_worker_name), ["worker_name"], ["end_time"]
        )
        null_delivery_cols = dict.fromkeys(
            ("delivery", "outcome"), null_lit.cast(STRING)
        )
        self.rows.write(latest_df.withColumns(null_delivery_cols), "start")

    def merge(self, lines_df: DataFrame, delivery: str) -> None:
        """Upsert each worker's last delivered line and quarantine invalid lines."""
        batch_label = f"delivery-{delivery}"
        if self.rows.has(batch_label):
            return
        with_raw_line_df = lines_df.withColumn("line", col("line_text"))
        parsed_df = trace_files.accepted_rows(with_raw_line_df, "instances")
        has_worker_name = col("worker_name").isNotNull()
        malformed_df = trace_files.rejected_lines(lines_df, ["instances"]).select(
            self._SET_ASIDE.names
        )
        null_key_df = parsed_df.filter(~has_worker_name).select(
            "line_id",
            col("line").alias("line_text"),
            lit(self._UNNAMED).alias("reason"),
        )
        self.set_aside.write(malformed_df.unionByName(null_key_df), batch_label)

        latest_df = materialize(
            max_row_per_key(
                parsed_df.filter(has_worker_name).drop("line"),
                ["worker_name"],
                ["line_id"],
            )
        )
        existing_keys_df = self.rows.read(keys_of=latest_df).select("worker_name")
        upserts_df = (
            latest_df.join(
                existing_keys_df.withColumn("outcome", lit("updated")),
                "worker_name",
                "left",
            )
            .fillna({"outcome": "inserted"})
            .withColumn("delivery", lit(delivery))
        )
        self.rows.write(upserts_df, batch_label)

    def read(self, delivery: str) -> DataFrame:
        """Return all rows, marked 'updated' or 'inserted' if ``delivery`` last wrote them, else 'kept'."""
        outcome = when(col("delivery") == delivery, col("outcome")).otherwise("kept")
        return self.rows.read().select(
            *TRACE_SCHEMAS["instances"].names, outcome.alias("outcome")
        )


class PoolGridTable:
    """Maintains the half-hourly pool series as late-arriving runs change past buckets.

    A batch re-aggregates only the buckets in which it has events. Every other bucket reuses its
    stored summary, offset by its new opening level, without reading any events. Events are
    partitioned by day. A deleted bucket is stored as a tombstone row with a null ``n_events``.
    """

    _EVENTS = build_schema(
        gpu_type=STRING,
        bucket_start=TIMESTAMP,
        event_time=DOUBLE,
        kind_no=INT,
        **dict.fromkeys(("job_name", "task_name", "worker_name"), STRING),
        **dict.fromkeys(events.DELTAS.values(), DOUBLE),
        **{COPIES: LONG},
    )
    _GRID = build_schema(
        gpu_type=STRING,
        bucket_start=TIMESTAMP,
        n_events=LONG,
        **dict.fromkeys((*features.MEASURES, "queue_trend"), DOUBLE),
    )

    def __init__(self, spark: SparkSession, folder: str):
        epoch_day = floor(unix_seconds("bucket_start") / DAY_SECONDS)
        self.events = PartitionedLog(
            spark, f"{folder}/pool_events", self._EVENTS, epoch_day
        )
        self.summaries = KeyedTable(
            spark, f"{folder}/bucket_summaries", events.SUMMARY_SCHEMA, POOL_BUCKET
        )
        self.grid = KeyedTable(spark, f"{folder}/pool_grid", self._GRID, POOL_BUCKET)

    def apply(self, new_events_df: DataFrame, batch_label: str) -> None:
        """Append events from ``events.event_timeline`` and upsert the buckets they change."""
        if not self.grid.has(batch_label):
            self.resume()
            self.events.write(self._as_stored(new_events_df), batch_label)
            self.resume()

    def reconcile(self, all_events_df: DataFrame, batch_label: str) -> None:
        """Sync the stored events to ``all_events_df``, adding missing events and retracting stale ones."""
        retractions_df = negate_counts(self.events.read())
        self.apply(
            consolidate_counts(
                self._as_stored(all_events_df).unionByName(retractions_df)
            ),
            batch_label,
        )

    def resume(self) -> None:
        """Apply the latest event batch to the grid if it has been logged but not yet applied."""
        batch_labels = self.events.labels()
        if not batch_labels or self.grid.has(batch_label := batch_labels[-1]):
            return
        if len(batch_labels) == 1:
            summaries_df = events.bucket_summaries(self.events.read())
        else:
            affected_keys_df = materialize(
                self.events.batch(batch_label).select(*POOL_BUCKET).distinct()
            )
            events_df = build_key_filter(affected_keys_df, POOL_BUCKET)(
                self.events.read(partitions_of=affected_keys_df)
            )
            recomputed_df = events.bucket_summaries(consolidate_counts(events_df))
            summaries_df = affected_keys_df.join(recomputed_df, POOL_BUCKET, "left")
        self.summaries.write(summaries_df, batch_label)

        stats_df = events.bucket_stats(self.summaries.read().dropna(subset="n_events"))
        grid_df = materialize(features.pool_grid(stats_df))
        existing_df = self.read()
        deleted_df = existing_df.select(*POOL_BUCKET).join(
            grid_df, POOL_BUCKET, "left_anti"
        )
        changed_df = grid_df.join(existing_df, grid_df.columns, "left_anti")
        self.grid.write(
            changed_df.unionByName(deleted_df, allowMissingColumns=True), batch_label
        )

    def read(self) -> DataFrame:
        """Return the stored series, excluding tombstones."""
        return self.grid.read().dropna(subset="n_events")

    def _as_stored(self, timeline: DataFrame) -> DataFrame:
        derived_cols = {
            "bucket_start": floor_to_bucket(col("event_time")),
            COPIES: row_multiplicity(timeline),
        }
        return timeline.withColumns(derived_cols).select(*self._EVENTS.names)


class TraceStore(Tables):
    """Incrementally updated trace tables for the given ``kinds``, exposed as ``Tables``.

    A delivered record replaces all rows with its key. Other rows, duplicates included, are unchanged.
    """

    _SET_ASIDE = build_schema(
        line_id=LONG, file_kind=STRING, line_text=STRING, reason=STRING
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        kinds: Sequence[str] = tuple(TRACE_SCHEMAS),
    ):
        super().__init__(spark, folder)
        self.kinds = kinds
        self.set_aside = BatchLog(spark, f"{folder}/set_aside", self._SET_ASIDE)
        self._tables = {
            name: KeyedTable(
                spark,
                f"{folder}/{name}",
                TABLE_SCHEMAS[name],
                audit.INTENDED_KEYS[name],
            )
            for name in (f"trace_{kind}" for kind in kinds)
        }

    def table(self, kind: str) -> KeyedTable:
        """Return the stored table for a trace kind."""
        return self._tables[f"trace_{kind}"]

    def start(self, traces: Tables) -> None:
        """Seed any empty tables from ``traces``."""
        empty_table_names = [
            name for name, table in self._tables.items() if table.is_empty()
        ]
        map_concurrently(
            self.spark,
            lambda name: self._tables[name].write(traces[name], "start"),
            empty_table_names,
        )

    def merge(self, lines_df: DataFrame) -> None:
        """Upsert each key's last delivered line and quarantine malformed and null-key lines."""
        batch_label = f"delivery-{delivery_fingerprint(lines_df)}"
        with_raw_line_df = lines_df.withColumn(
            "line", struct(*TABLE_SCHEMAS["landed_lines"].names)
        )

        def merge_kind(kind: str) -> DataFrame:
            table = self.table(kind)
            parsed_df = trace_files.accepted_rows(with_raw_line_df, kind)
            valid_df = parsed_df.dropna(subset=table.keys).drop("line")
            table.write(max_row_per_key(valid_df, table.keys, ["line_id"]), batch_label)
            null_key_df = parsed_df.filter(
                exists(array(*table.keys), lambda key: key.isNull())
            )
            return null_key_df.select("line.*", lit("no_key").alias("reason"))

        malformed_df = trace_files.rejected_lines(lines_df, self.kinds).select(
            self._SET_ASIDE.names
        )
        null_key_dfs = map_concurrently(self.spark, merge_kind, self.kinds)
        self.set_aside.write(
            reduce(DataFrame.unionByName, null_key_dfs, malformed_df), batch_label
        )

    def _scan(self, table: str) -> DataFrame:
        return self._tables[table].read()


def delivery_fingerprint(lines_df: DataFrame) -> str:
    """Fingerprint a delivery by row count and content hash to detect duplicate deliveries."""
    return "{}_{}".format(*lines_df.agg(count("*"), bit_xor(xxhash64("*"))).first())


def iter_id_batches(
    rows: DataFrame, id_column: str, n_batches: int
) -> Iterator[tuple[str, DataFrame]]:
    """Yield ``(label, batch)`` pairs that split ``rows`` into at most ``n_batches`` ascending ID ranges."""
    min_id, max_id = rows.agg(F.min(id_column), F.max(id_column)).first()
    if min_id is not None:
        range_size = (max_id - min_id) // n_batches + 1
        for start_id in range(min_id, max_id + 1, range_size):
            end_id = min(start_id + range_size - 1, max_id)
            yield f"ids_{start_id}_{end_id}", rows.filter(
                col(id_column).between(start_id, end_id)
            )


class ForecastTable:
    """Maintains the active forecasts as revisions, duplicates and out-of-order forecasts arrive."""

    def __init__(self, spark: SparkSession, folder: str):
        path = f"{folder}/current_forecasts"
        self.rows = KeyedTable(spark, path, TABLE_SCHEMAS["forecast_log"], FORECAST_KEY)

    def apply(self, forecasts: DataFrame, batch_label: str) -> None:
        """Upsert a forecast log batch. A late-arriving forecast never overwrites a newer one."""
        self.rows.merge(forecasts, batch_label, forecasts_in_force)

    def read(self) -> DataFrame:
        """Return the active forecasts."""
        return self.rows.read().select(
            *FORECAST_KEY, "forecast_id", "issued_at", "predicted_peak"
        )


def merge_instance_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the delivered lines into the instance table and return the result."""
    tables = Tables(spark, data_dir)
    instance_table = InstanceTable(
        spark, storage.resolve_output_folder(spark, output_dir)
    )
    instance_table.start(tables["trace_instances"])
    lines_df = tables["landed_lines"]
    delivery = delivery_fingerprint(lines_df)
    instance_table.merge(lines_df, delivery)
    return instance_table.read(delivery)


def incremental_grid_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Populate the stored pool series in two batches: a historical backfill, then the last week's runs.

    Rerunning on the same files is a no-op. If the files have changed, only the difference between
    their events and the stored ones is loaded, so the result always matches ``pool_grid`` on the
    same input.
    """
    tables = Tables(spark, data_dir)
    instances_df, sensors_df, tasks_df, jobs_df = (
        tables[f"trace_{kind}"] for kind in ("instances", "sensors", "tasks", "jobs")
    )
    version = storage.compute_version(instances_df, sensors_df, tasks_df, jobs_df)
    backfill_label = f"settled-{version}"
    recent_label = f"recent-{version}"
    grid_table = PoolGridTable(spark, storage.resolve_output_folder(spark, output_dir))
    grid_table.resume()
    batch_labels = grid_table.events.labels()

    if set(batch_labels) <= {backfill_label}:
        max_end_time = instances_df.agg(F.max("end_time")).first()[0] or 0.0
        is_historical = col("end_time") <= max_end_time - RECENT_DAYS * DAY_SECONDS
        spans_df = build_queue_spans(tables, fold_copies=True)
        initial_batches = {
            backfill_label: (is_historical, spans_df),
            recent_label: (~is_historical, spans_df.limit(0)),
        }
        for batch_label, (is_included, new_spans_df) in initial_batches.items():
            new_runs_df = runs.gpu_runs(
                instances_df.filter(is_included), sensors_df, tasks_df, fold_copies=True
            )
            grid_table.apply(
                events.event_timeline(new_runs_df, new_spans_df), batch_label
            )
    elif not batch_labels[-1].endswith(version):
        grid_table.reconcile(
            build_event_timeline(tables, fold_copies=True),
            f"change{len(batch_labels)}-{version}",
        )
    return grid_table.read()


def current_forecast_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = FORECAST_BATCHES,
) -> DataFrame:
    """Upsert the forecast log in batches of ascending ID and return the active forecasts."""
    forecasts = Tables(spark, data_dir)["forecast_log"]
    forecast_table = ForecastTable(
        spark, storage.resolve_output_folder(spark, output_dir)
    )
    for batch_label, batch_df in iter_id_batches(forecasts, "forecast_id", n_batches):
        forecast_table.apply(batch_df, batch_label)
    return forecast_table.read()

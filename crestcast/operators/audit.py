"""Data quality checks on the inputs, and the impact of failures on the derived series."""

import operator
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from crestcast.functions.units import percent_of, percent_to_gpus
from crestcast.operators.accounting import gpu_hours
from crestcast.operators.relations import explode_rows, sum_columns
from crestcast.operators.runs import TASK_KEY, gpu_tasks, join_task_plans
from crestcast.operators.series import missing_buckets_after
from crestcast.operators.skew import COPIES, folded, salted_join
from crestcast.runtime import materialize, map_concurrently
from crestcast.schemas import DOUBLE, SERIES_KEYS

# Each table's expected primary key, and the parent table that its foreign key references.
INTENDED_KEYS = {
    "trace_jobs": ["job_name"],
    "trace_tasks": TASK_KEY,
    "trace_instances": ["worker_name"],
    "trace_sensors": ["worker_name"],
    "trace_machines": ["machine"],
}
PARENTS = {
    "trace_tasks": "trace_jobs",
    "trace_instances": "trace_tasks",
    "trace_sensors": "trace_instances",
}

# Duplicate keys are broadcast as hash bucket IDs, which caps the broadcast size at any data volume.
KEY_BUCKETS = 1 << 20


def audit_integrity(traces: Mapping[str, DataFrame]) -> DataFrame:
    """Count the failing rows for each trace table and integrity check.

    Keys are counted first, so full-row comparison is only needed for duplicate keys.
    """
    spark = traces["trace_jobs"].sparkSession
    keys = list(dict.fromkeys(map(tuple, INTENDED_KEYS.values())))
    counts_by_key = dict(
        zip(keys, map_concurrently(spark, partial(_count_keys, traces), keys))
    )
    counts = {table: counts_by_key[tuple(key)] for table, key in INTENDED_KEYS.items()}
    reports = [
        _check_rows(traces[table], table, counts[table]) for table in INTENDED_KEYS
    ]
    reports += [
        _check_orphans(table, counts[parent]) for table, parent in PARENTS.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def _count_keys(traces: Mapping[str, DataFrame], key: tuple[str, ...]) -> DataFrame:
    """Count rows per ``key`` value in each table that uses it as a primary or foreign key.

    Each count column is named after its table. Only duplicate key values are listed. The rest are
    aggregated under a null key, grouped by which primary key tables contain them. ``has_null``
    flags the keys that actually contain a null.
    """
    pk_tables = [
        table
        for table, primary_key in INTENDED_KEYS.items()
        if tuple(primary_key) == key
    ]
    fk_tables = [table for table, parent in PARENTS.items() if parent in pk_tables]
    tables = list(dict.fromkeys(pk_tables + fk_tables))
    key_dfs = (traces[table].select(*key, lit(1).alias(table)) for table in tables)
    all_keys = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), key_dfs)
    key_counts = all_keys.fillna(0, tables).groupBy(*key).agg(*sum_columns(*tables))
    is_duplicate = reduce(operator.or_, (col(table) > 1 for table in pk_tables))
    grouped = key_counts.groupBy(
        *(when(is_duplicate, col(name)).alias(name) for name in key),
        *((col(table) > 0).alias(f"is_in_{table}") for table in pk_tables),
        _any_null(key).alias("has_null"),
    )
    return materialize(grouped.agg(*sum_columns(*tables)))


def _check_rows(rows: DataFrame, table: str, counts: DataFrame) -> DataFrame:
    key = INTENDED_KEYS[table]
    n_rows = col(table)
    multiplicity = col(COPIES)
    time_checks = {}
    if "start_time" in rows.columns:
        time_checks["missing_time"] = _any_null(["start_time", "end_time"])
        time_checks["ends_before_start"] = col("end_time") < col("start_time")
    flagged_rows = _flag_possible_duplicates(
        rows, counts.filter(n_rows > 1), key
    ).withColumns(time_checks)
    may_be_duplicate = col("may_repeat")
    # Reduce known-unique rows to their check flags so that they aggregate before the shuffle.
    masked_rows = flagged_rows.withColumns(
        {name: when(may_be_duplicate, col(name)) for name in rows.columns}
    )
    row_failures = {
        "repeated_row": when(may_be_duplicate & (multiplicity > 1), multiplicity - 1),
        **{name: when(col(name), multiplicity) for name in time_checks},
    }
    failed_rows = (
        folded(masked_rows)
        .withColumns(row_failures)
        .dropna("all", subset=list(row_failures))
        .select(*key, _any_null(key).alias("has_null"), *row_failures)
    )
    key_counts = (
        counts.unionByName(failed_rows, allowMissingColumns=True)
        .groupBy(*key, "has_null")
        .agg(*sum_columns(table, *row_failures))
    )
    n_distinct_rows = n_rows - coalesce("repeated_row", lit(0))
    failures = {
        "repeated_row": col("repeated_row"),
        "null_key": when(col("has_null"), n_rows),
        "conflicting_key": when(~_any_null(key) & (n_distinct_rows > 1), n_rows),
        **{name: col(name) for name in time_checks},
    }
    return _summarize_failures(key_counts, table, failures)


def _flag_possible_duplicates(
    rows: DataFrame, duplicate_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add ``may_repeat``: true if a key, even null, is in a hash bucket of ``duplicate_keys``."""
    bucket = pmod(xxhash64(*key), lit(KEY_BUCKETS))
    buckets = duplicate_keys.select(bucket.alias("key_bucket")).distinct()
    joined = rows.join(broadcast(buckets), bucket == col("key_bucket"), "left")
    return joined.select(
        *rows.columns, col("key_bucket").isNotNull().alias("may_repeat")
    )


def _check_orphans(table: str, counts: DataFrame) -> DataFrame:
    is_orphan = col("has_null") | (col(PARENTS[table]) == 0)
    return _summarize_failures(counts, table, {"orphan": when(is_orphan, col(table))})


def _any_null(columns: Sequence[str]) -> Column:
    return reduce(operator.or_, (col(name).isNull() for name in columns))


def _summarize_failures(
    key_counts: DataFrame, table: str, failures: Mapping[str, Column]
) -> DataFrame:
    counts = {"n_rows": col(table), **failures}
    totals = key_counts.agg(
        *(coalesce(F.sum(n), lit(0)).alias(c) for c, n in counts.items())
    )
    checks = [
        {
            "table_name": table,
            "check_name": c,
            "n_rows": col("n_rows"),
            "n_failed": col(c),
        }
        for c in failures
    ]
    return totals.select(explode_rows(*checks))


def uncounted_reservations(
    instances: DataFrame, sensors: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Break down each pool's reserved GPUs by inclusion in the usage series or exclusion reason."""
    measured_workers = sensors.select(
        "worker_name", lit(True).alias("is_measured")
    ).distinct()
    status = (
        when(col("start_time").isNull(), "not_started")
        .when(col("end_time").isNull(), "not_ended")
        .when(col("is_measured"), "counted")
        .otherwise("unmeasured")
    )
    plans = gpu_tasks(tasks).select(*TASK_KEY, "gpu_type", "plan_gpu")
    flagged_instances = salted_join(
        instances, measured_workers, ["worker_name"], "left", right_is_unique=True
    )
    reserved = col("plan_gpu") * col(COPIES)
    by_status = (
        join_task_plans(flagged_instances, plans, instances, fold_copies=True)
        .filter(col("plan_gpu").isNotNull())
        .groupBy("gpu_type", status.alias("fate"))
        .agg(
            F.sum(COPIES).alias("n_instances"),
            percent_to_gpus(F.sum(reserved)).alias("reserved_gpus"),
            gpu_hours(reserved).alias("reserved_gpu_hours"),
        )
    )
    pool_gpus = F.sum("reserved_gpus").over(Window.partitionBy("gpu_type"))
    return by_status.withColumn(
        "share_pct", percent_of(col("reserved_gpus"), pool_gpus)
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Compute each column's row count, null count and control ``total`` of values or lengths."""
    profiles = []
    for field in rows.schema:
        value = col(field.name) if field.dataType == DOUBLE else length(field.name)
        profiles.append(
            struct(
                lit(field.name).alias("column_name"),
                count("*").alias("n_rows"),
                (count("*") - count(field.name)).alias("n_null"),
                coalesce(F.sum(value).cast("double"), lit(0.0)).alias("total"),
            )
        )
    return rows.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def reading_gaps(readings: DataFrame) -> DataFrame:
    """Summarize the missing buckets, null peaks and duplicate readings in each series."""
    buckets = readings.groupBy(*SERIES_KEYS, "bucket_start").agg(
        count("*").alias("n_copies"), F.max("util_max").alias("util_max")
    )
    return (
        buckets.withColumn("gap", missing_buckets_after(SERIES_KEYS))
        .groupBy(*SERIES_KEYS)
        .agg(
            (count("*") + F.sum("gap")).alias("n_buckets"),
            F.sum("gap").alias("n_missing"),
            F.max("gap").alias("longest_gap"),
            count_if(col("util_max").isNull()).alias("n_without_peak"),
            (F.sum("n_copies") - count("*")).alias("n_repeated"),
        )
    )

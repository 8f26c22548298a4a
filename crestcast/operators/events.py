"""Compute each pool's GPU levels per event and per time bucket from runs and queue spans.

Each interval produces two events regardless of its length, and a level is the running sum of their
deltas. Bucket statistics are built from *summaries* of consecutive events. For each measure, a
summary holds the number ``n`` of events that affect it, their ``net`` change, and the ``sum`` and
``peak`` of the resulting levels, relative to the start of the segment. Consecutive summaries are
mergeable, so events are only sorted within small range partitions (slices), and a late-arriving
event only changes the summary of its own bucket.

Events may be pre-aggregated with row counts, except where the output lists individual events.
Unless ``slicer_from_scans`` has assigned their slices, they are materialized and sampled first.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    get,
    greatest,
    lit,
    try_divide,
    unix_seconds,
    when,
    xxhash64,
)

from crestcast.functions.clock import BUCKET_SECONDS, floor_to_bucket
from crestcast.functions.units import (
    to_fixed_point_parts,
    coarse_units_to_gpus,
    fixed_point_column_names,
    parts_to_gpus,
    parts_to_coarse_units,
)
from crestcast.operators.relations import explode_literals, explode_rows, sum_columns
from crestcast.operators.running import (
    preceding_rows_window,
    running_sums,
    running_sums_within_slices,
)
from crestcast.operators.runs import TASK_KEY, TraceSamples, gpu_tasks
from crestcast.operators.skew import row_multiplicity, select_with_counts
from crestcast.operators.slicing import (
    SLICE,
    RangePartitioner,
    sample_fraction,
    stored_in_slices,
)
from crestcast.schemas import TIMESTAMP, LONG, DOUBLE, STRING, build_schema

# Events with the same timestamp are applied in this order.
EVENT_KINDS = ("start", "end", "enqueue", "dequeue")
_event_kind_index = EVENT_KINDS.index

# Maps each level to its delta column.
DELTAS = {"gpu_util": "d_gpu_util", "gpu_plan": "d_gpu_plan", "gpu_queue": "d_queue"}

# Only identical events tie on this sort key, so results do not depend on input order.
EVENT_ORDER = [
    "event_time",
    "kind_no",
    "worker_name",
    "job_name",
    "task_name",
    *DELTAS.values(),
]

POOL_BUCKET = ["gpu_type", "bucket_start"]

# The sampling fraction is derived from file sizes. Overestimating the row size only oversamples.
_MOST_ROW_BYTES = 256
_FEW_DRAWS = 8

_NET_PARTS = fixed_point_column_names(*(f"{level}_net" for level in DELTAS))

SUMMARY_SCHEMA = build_schema(
    gpu_type=STRING,
    bucket_start=TIMESTAMP,
    n_events=LONG,
    **{f"{level}_n": LONG for level in DELTAS},
    **{f"{level}_{stat}": DOUBLE for level in DELTAS for stat in ("sum", "peak")},
    **dict.fromkeys(_NET_PARTS, DOUBLE),
)


def usage_events(runs: DataFrame) -> DataFrame:
    """Emit start and end events per run. Null usage becomes zero; a null reservation stays null."""
    deltas = {
        "d_gpu_util": coalesce("gpu_wrk_util", lit(0.0)),
        "d_gpu_plan": F.col("plan_gpu"),
    }
    pair = _explode_event_pair({"start": "start_time", "end": "end_time"}, deltas)
    return select_with_counts(
        runs, "gpu_type", "job_name", "task_name", "worker_name", pair
    )


def queue_events(spans: DataFrame) -> DataFrame:
    """Emit enqueue and dequeue events per span, dropping only the events with a null time."""
    time_cols = {"enqueue": "submit_time", "dequeue": "start_time"}
    pair = _explode_event_pair(time_cols, {"d_queue": F.col("plan_gpu")})
    events = select_with_counts(spans, "gpu_type", "job_name", "task_name", pair)
    return events.dropna(subset="event_time")


def _explode_event_pair(time_cols: dict[str, str], deltas: dict[str, Column]) -> Column:
    negated_deltas = {name: 0.0 - delta for name, delta in deltas.items()}
    return explode_rows(
        *(
            {
                "event_time": F.col(time_col),
                "kind_no": _event_kind_index(kind),
                **event_deltas,
            }
            for (kind, time_col), event_deltas in zip(
                time_cols.items(), (deltas, negated_deltas)
            )
        )
    )


def event_timeline(runs: DataFrame, spans: DataFrame) -> DataFrame:
    """Union usage and queue events. A delta is null if the event does not affect that level."""
    return usage_events(runs).unionByName(queue_events(spans), allowMissingColumns=True)


def slicer_from_scans(samples: TraceSamples) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that adds ``slice_no`` to ``event_timeline``, without running its joins.

    A trace row already determines its events' timestamps and tie-break order, so a sample of the
    scans is a proxy for a sample of the events. The exception is a worker or job skewed enough to
    dominate a slice, since its sort order and join fan-out are only known after the joins. In that
    case the transform falls back to materializing the events and sampling them directly.
    """
    spark = samples.instances.source.sparkSession
    fraction = sample_fraction(spark, samples.n_bytes() / _MOST_ROW_BYTES)
    instances, sensors, tasks, jobs = (sample.thinned(fraction) for sample in samples)

    def to_proxy_events(
        df: DataFrame, key_cols: Sequence[str], **time_cols: str
    ) -> DataFrame:
        event_rows = [
            {"event_time": F.col(col), "kind_no": _event_kind_index(k)}
            for k, col in time_cols.items()
        ]
        return df.select(explode_rows(*event_rows), *key_cols)

    valid_runs = instances.dropna(subset=["worker_name", "start_time", "end_time"])
    proxy_dfs = [
        to_proxy_events(
            valid_runs, ["worker_name", *TASK_KEY], start="start_time", end="end_time"
        ),
        to_proxy_events(
            jobs.dropna(subset="job_name"), ["job_name"], enqueue="start_time"
        ),
        to_proxy_events(gpu_tasks(tasks), TASK_KEY, dequeue="start_time"),
        sensors.select("worker_name").dropna(),
    ]
    sample = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), proxy_dfs)
    entity_id = coalesce("worker_name", "job_name", F.col("event_time").cast("string"))
    skew_key = when(entity_id.isNotNull(), xxhash64("kind_no", entity_id)).alias(
        "owner"
    )
    partitioner = RangePartitioner(sample, EVENT_ORDER, skew_key)
    _, key_counts = np.unique(
        partitioner.drawn["owner"].drop_null(), return_counts=True
    )
    skew_threshold = max(len(partitioner.drawn) / partitioner.n_slices / 2, _FEW_DRAWS)
    if key_counts.max(initial=0) > skew_threshold:
        return partial(stored_in_slices, order=EVENT_ORDER)
    return partitioner.number


def event_columns() -> list[Column | str]:
    """Return the columns describing an event within its pool, decoding ``kind_no`` to its name."""
    kind = get(array(*map(lit, EVENT_KINDS)), F.col("kind_no")).alias("kind")
    return [
        "event_time",
        kind,
        "job_name",
        "task_name",
        "worker_name",
        *DELTAS.values(),
    ]


def _changes() -> dict[str, Column]:
    """Split each level's delta into fixed-point parts for exact summation."""
    parts = [
        to_fixed_point_parts(level, F.col(delta)) for level, delta in DELTAS.items()
    ]
    return {name: part for level_parts in parts for name, part in level_parts.items()}


def levels_after_events(events: DataFrame) -> DataFrame:
    """Return each event with its per-pool sequence number ``seq`` and resulting levels, in GPUs.

    A level is null if the event does not affect it. Events must not be pre-aggregated.
    """
    summed = running_sums(
        events, ["gpu_type"], EVENT_ORDER, {"seq": lit(1), **_changes()}
    )
    levels = [
        when(F.col(delta).isNotNull(), parts_to_gpus(level)).alias(level)
        for level, delta in DELTAS.items()
    ]
    return summed.select("gpu_type", "seq", *event_columns(), *levels)


def _summarize_segments(events: DataFrame, width: int) -> DataFrame:
    """Compute one summary per pool, bucket and slice, repartitioned by pool."""
    keys = ["bucket_start", "gpu_type"]
    row_count = row_multiplicity(events)
    deltas = _changes()
    sliced = (
        events if SLICE in events.columns else stored_in_slices(events, EVENT_ORDER)
    )
    bucketed = sliced.withColumn(
        "bucket_start", floor_to_bucket(F.col("event_time"), width)
    )
    terms = {part: expr * row_count for part, expr in deltas.items()}
    summed = running_sums_within_slices(bucketed, keys, EVENT_ORDER, terms)
    summed = summed.select(
        "*", *(expr.alias(f"own_{part}") for part, expr in deltas.items())
    )

    def sum_through_first_duplicate(part: str) -> Column:
        return F.col(part) - F.col(f"own_{part}") * (row_count - 1)

    endpoints = []
    aggregates = [F.sum(row_count).alias("n_events")]
    for level, delta in DELTAS.items():
        has_delta = F.col(delta).isNotNull()
        endpoints += [
            parts_to_coarse_units(level, sum_through_first_duplicate).alias(
                f"{level}_first"
            ),
            when(has_delta, parts_to_coarse_units(level)).alias(f"{level}_last"),
        ]
        # Duplicate events are consecutive, so the resulting levels form an arithmetic sequence.
        first = F.col(f"{level}_first")
        last = F.col(f"{level}_last")
        net_col_pairs = zip(
            fixed_point_column_names(f"own_{level}"),
            fixed_point_column_names(f"{level}_net"),
        )
        aggregates += [
            F.sum(when(has_delta, row_count).otherwise(0)).alias(f"{level}_n"),
            F.sum((first + last) / 2 * row_count).alias(f"{level}_sum"),
            F.max(greatest(first, last)).alias(f"{level}_peak"),
            *(
                F.sum(F.col(delta_col) * row_count).alias(net_col)
                for delta_col, net_col in net_col_pairs
            ),
        ]
    # Safe to partition by pool: there is now one row per bucket and slice rather than per event.
    return (
        summed.select("*", *endpoints)
        .groupBy(SLICE, *keys)
        .agg(*aggregates)
        .repartition("gpu_type")
    )


def bucket_summaries(events: DataFrame, width: int = BUCKET_SECONDS) -> DataFrame:
    """Compute one summary per pool and non-empty epoch-aligned bucket, for storage."""
    return _merge_summaries(
        _accumulate_levels(_summarize_segments(events, width), POOL_BUCKET, SLICE),
        POOL_BUCKET,
    )


def bucket_stats(summaries: DataFrame) -> DataFrame:
    """Compute each bucket's event count, and its mean levels and peak usage in GPUs.

    Means are per event, not time-weighted, and the level carried over from the previous bucket is
    not counted as an observation. A statistic is null if no event in the bucket affects its level.
    """
    return _accumulate_levels(summaries, ["gpu_type"], "bucket_start").select(
        *POOL_BUCKET, *_bucket_stat_columns()
    )


def bucket_stats_from_events(events: DataFrame) -> DataFrame:
    """Compute ``bucket_stats`` directly from events, saving one window operation."""
    return _merge_summaries(
        _cumulative_segment_summaries(events, BUCKET_SECONDS), POOL_BUCKET
    ).select(*POOL_BUCKET, *_bucket_stat_columns())


def multi_width_stats(
    events: DataFrame, widths: Sequence[int], utc_offset: int
) -> DataFrame:
    """Compute ``bucket_stats`` for all widths in one pass, aligned to midnight at ``utc_offset``."""
    min_width = min(widths)
    if any(seconds % min_width for seconds in (*widths, utc_offset)):
        raise ValueError(
            f"every width and the offset must be a multiple of {min_width} seconds"
        )
    coarse_start = floor_to_bucket(
        unix_seconds("bucket_start"), F.col("width_seconds"), utc_offset
    )
    rebucketed = (
        _cumulative_segment_summaries(events, min_width)
        .withColumn("width_seconds", explode_literals(widths))
        .withColumn("bucket_start", coarse_start)
    )
    keys = ["width_seconds", *POOL_BUCKET]
    return _merge_summaries(rebucketed, keys).select(*keys, *_bucket_stat_columns())


def _cumulative_segment_summaries(events: DataFrame, width: int) -> DataFrame:
    return _accumulate_levels(
        _summarize_segments(events, width), ["gpu_type"], "bucket_start", SLICE
    )


def _accumulate_levels(
    summaries: DataFrame, keys: Sequence[str], *order: str
) -> DataFrame:
    """Offset each summary's levels by the net change of all preceding summaries for its key."""
    preceding_window = preceding_rows_window(keys, order)
    adjusted_cols = {}
    prefix_sums = (
        F.sum(part).over(preceding_window).alias(f"before_{part}")
        for part in _NET_PARTS
    )
    for level in DELTAS:
        offset = coalesce(parts_to_coarse_units(f"before_{level}_net"), lit(0.0))
        adjusted_cols[f"{level}_sum"] = F.col(f"{level}_sum") + offset * F.col(
            f"{level}_n"
        )
        adjusted_cols[f"{level}_peak"] = F.col(f"{level}_peak") + offset
    return summaries.select("*", *prefix_sums).withColumns(adjusted_cols)


def _merge_summaries(cumulative_summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    additive_cols = [f"{level}_{stat}" for level in DELTAS for stat in ("n", "sum")]
    peaks = [F.max(f"{level}_peak").alias(f"{level}_peak") for level in DELTAS]
    return cumulative_summaries.groupBy(*keys).agg(
        *sum_columns("n_events", *additive_cols, *_NET_PARTS), *peaks
    )


def _bucket_stat_columns() -> list[Column | str]:
    def mean(level: str) -> Column:
        return coarse_units_to_gpus(try_divide(f"{level}_sum", f"{level}_n"))

    return [
        "n_events",
        mean("gpu_util").alias("util_mean"),
        coarse_units_to_gpus(F.col("gpu_util_peak")).alias("util_max"),
        mean("gpu_plan").alias("plan_mean"),
        mean("gpu_queue").alias("queue_mean"),
    ]

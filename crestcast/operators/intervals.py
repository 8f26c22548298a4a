"""Split, sum and merge half-open intervals ``[start_time, end_time)`` in epoch seconds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    date_add,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    sequence,
    timestamp_seconds,
    unix_date,
    when,
)

from crestcast.functions import clock
from crestcast.operators.relations import explode_rows, sum_columns
from crestcast.operators.running import preceding_rows_window, cumulative_window
from crestcast.operators.skew import row_multiplicity, crowded_keys, select_with_counts
from crestcast.runtime import get_parallelism

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)

# A task processing whole periods buffers two aggregations and two sorts, so use smaller partitions.
_BUFFERS_PER_SWEEP = 4


def _period_start(seconds: int) -> Column:
    """Return the start of the epoch-aligned period containing ``start_time``."""
    return floor(col("start_time") / seconds) * seconds


def split_by_period(intervals: DataFrame, seconds: int, period_col: str) -> DataFrame:
    """Split intervals into one row per epoch-aligned period, with its start in ``period_col``."""
    first = _period_start(seconds)
    last = (ceil(col("end_time") / seconds) - 1) * seconds
    starts = sequence(first, greatest(first, last), lit(seconds))
    return _clip(
        intervals.withColumn(period_col, explode(starts)),
        col(period_col),
        col(period_col) + seconds,
    )


def split_by_day(intervals: DataFrame, zone: str = clock.LOCAL_ZONE) -> DataFrame:
    """Split each interval into one row per ``local_day`` it overlaps."""
    first = clock.local_day(timestamp_seconds(floor("start_time")), zone)
    last = clock.local_day(timestamp_seconds(ceil("end_time") - 1), zone)
    return _clip(
        intervals.withColumn(
            "day_no", explode(sequence(unix_date(first), unix_date(last)))
        )
        .withColumn("local_day", date_from_unix_date("day_no"))
        .drop("day_no"),
        clock.local_midnight("local_day", zone),
        clock.local_midnight(date_add("local_day", 1), zone),
    )


def _clip(intervals: DataFrame, start: Column, end: Column) -> DataFrame:
    return intervals.withColumns(
        {
            "start_time": greatest("start_time", start),
            "end_time": least("end_time", end),
        }
    )


def keys_with_bursts(
    intervals: DataFrame, key: str, period_seconds: int = clock.DAY_SECONDS
) -> set[str]:
    """Return the ``key`` values that ``skew.crowded_keys`` flags as skewed in any start period."""
    period = floor(col("start_time") / period_seconds).alias("period_no")
    starts = intervals.select(key, period).dropna()
    return {hot_key[key] for hot_key in crowded_keys(starts, starts.columns)}


def sum_overlapping(
    intervals: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    period_seconds: int = clock.DAY_SECONDS,
    has_bursts: bool = True,
) -> DataFrame:
    """Sum each key's overlapping intervals into steps: disjoint intervals of constant level.

    Each of ``value_cols`` is summed over the intervals covering the step, and ``n_started`` counts
    those that start with it. Idle time produces no step. Intervals may be pre-aggregated.

    Splitting at period boundaries first makes periods independent, so a key's history is processed
    in parallel. Deltas with the same timestamp are summed before the shuffle, and sub-second deltas
    are accumulated separately. A period's window partition thus has at most ``period_seconds + 1``
    rows, regardless of the number of intervals or their timestamp precision.

    This takes three shuffles. If ``keys_with_bursts`` finds no skewed keys, disable ``has_bursts``
    to process each key and period in one task, giving the same result with a single shuffle.
    """
    projected = select_with_counts(
        intervals, *keys, *value_cols, "start_time", "end_time"
    )
    row_count = row_multiplicity(projected)
    segments = split_by_period(
        projected.withColumn("began", col("start_time")), period_seconds, "period_start"
    )
    group_cols = ["period_start", *keys]
    if not has_bursts:
        segments = segments.repartition(
            get_parallelism(segments.sparkSession) * _BUFFERS_PER_SWEEP, *group_cols
        )
    start_event = {
        "start_time": col("start_time"),
        "n_started": when(col("start_time") == col("began"), row_count).otherwise(0),
        "n_open": 1,
        **{name: col(name) * row_count for name in value_cols},
    }
    end_event = {
        "start_time": col("end_time"),
        "n_started": 0,
        "n_open": -1,
        **{name: -col(name) * row_count for name in value_cols},
    }
    level_cols = ["n_open", *value_cols]
    deltas = (
        _add_whole_second_changes(
            segments.select(*group_cols, explode_rows(start_event, end_event)),
            level_cols,
        )
        .groupBy(*group_cols, "start_time")
        .agg(*sum_columns("n_started", *level_cols))
    )
    steps = _accumulate_changes(deltas, group_cols, level_cols).filter(
        col("n_open") > 0
    )
    return steps.drop("n_open", "period_start")


def _add_whole_second_changes(
    deltas: DataFrame, level_cols: Sequence[str]
) -> DataFrame:
    """Copy each sub-second delta to the next whole second and add a zero delta at the previous one.

    Whole-second rows alone then sum to the correct levels, and each split second has a baseline row.
    """
    time = col("start_time")
    second = _period_start(1)
    times = when(time == second, array(time)).otherwise(array(second, time, second + 1))
    effective_time = col("booked")
    return deltas.withColumn("booked", explode(times)).withColumns(
        {
            "start_time": effective_time,
            "n_started": when(effective_time == time, col("n_started")).otherwise(0),
            **{
                name: when(effective_time >= time, col(name)).otherwise(0)
                for name in level_cols
            },
        }
    )


def _accumulate_changes(
    deltas: DataFrame, group_cols: Sequence[str], level_cols: Sequence[str]
) -> DataFrame:
    """Compute whole-second and sub-second running sums, offsetting the latter by their baseline."""
    is_subsecond = col("start_time") > col("second")
    bucketed = deltas.withColumn("second", _period_start(1))
    sum_window = Window.partitionBy(*group_cols, "inside").orderBy("start_time")
    summed = bucketed.withColumn(
        "inside", when(is_subsecond, col("second"))
    ).withColumns(
        {
            "end_time": lead("start_time").over(sum_window),
            **{
                name: F.sum(name).over(sum_window.rowsBetween(*_CUMULATIVE_FRAME))
                for name in level_cols
            },
        }
    )
    per_second_window = Window.partitionBy(*group_cols, "second").orderBy("start_time")

    def get_baseline(name: str) -> Column:
        return F.first(name).over(per_second_window.rowsBetween(*_CUMULATIVE_FRAME))

    adjusted_cols = {
        name: col(name) + when(is_subsecond, get_baseline(name)).otherwise(0)
        for name in level_cols
    }
    end_time = coalesce(
        lead("start_time").over(per_second_window), get_baseline("end_time")
    )
    return summed.withColumns({"end_time": end_time, **adjusted_cols}).drop(
        "second", "inside"
    )


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    """Merge overlapping or adjacent intervals per key. Each key is processed by a single task."""
    order = ["start_time", "end_time"]
    prev_max_end = F.max("end_time").over(preceding_rows_window(keys, order))
    starts_new_group = when(col("start_time") <= prev_max_end, 0).otherwise(1)
    return (
        intervals.withColumn("opens_spell", starts_new_group)
        .withColumn(
            "spell_no", F.sum("opens_spell").over(cumulative_window(keys, order))
        )
        .groupBy(*keys, "spell_no")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            *aggregates,
        )
        .drop("spell_no")
    )


def merge_steps(
    steps: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    period_seconds: int = clock.DAY_SECONDS,
) -> DataFrame:
    """Apply ``merge_intervals`` to ``sum_overlapping`` output without shuffling a key to one task.

    Steps are first merged within each second. Only intervals touching its boundaries (at most two)
    are then merged within the period, and likewise across periods. ``aggregates`` are therefore
    applied three times, and must be sums, minima or maxima aliased to their input column name.
    """

    def merge_within(df: DataFrame, scope: Column) -> DataFrame:
        return merge_intervals(
            df.withColumn("scope", scope), ["scope", *keys], aggregates
        )

    start = col("start_time")
    end = col("end_time")
    merged = merge_within(steps, _period_start(1))
    for seconds, parent_scope in (
        (1, _period_start(period_seconds)),
        (period_seconds, None),
    ):
        is_interior = (start > _period_start(seconds)) & (
            end < _period_start(seconds) + seconds
        )
        merged = merge_within(merged, when(is_interior, start).otherwise(parent_scope))
    return merged.drop("scope")

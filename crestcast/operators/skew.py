"""Joins that handle key skew on either side.

Adaptive query execution (AQE) alone is not enough. It cannot split the right side of a left join,
and it detects skew by compressed partition size, which underestimates heavily duplicated rows.
"""

import logging
from collections.abc import Callable, Collection, Sequence
from functools import partial, reduce
from itertools import chain
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from crestcast.runtime import (
    estimated_bytes,
    reduce_partitions,
    materialize_with_metrics,
    map_concurrently,
    get_parallelism,
    materialize_and_check_size,
)

log = logging.getLogger(__name__)

# Copy count column of a ``folded`` DataFrame: the number of identical rows each row represents.
COPIES = "n_copies"

SAMPLED_ROWS = 0.01
_SALTS_PER_TASK = 8
_COPIES_PER_ARRAY = 1 << 16


def crowded_keys(
    rows: DataFrame, keys: Sequence[str], fraction: float = SAMPLED_ROWS
) -> list[Row]:
    """Find skewed keys by sampling every partition.

    A key is skewed if it exceeds half of one task's share of the rows, so the result is bounded by
    two keys per task.
    """
    sample = rows.select(*keys).sample(fraction, seed=0)
    counts = reduce_partitions(sample.groupBy(*keys).agg(count("*").alias("n_sampled")))
    threshold = counts.agg(
        F.sum("n_sampled") / get_parallelism(rows.sparkSession) / 2
    ).scalar()
    skewed = counts.filter(col("n_sampled") > greatest(threshold, lit(1)))
    return skewed.select(*keys).collect()


class SkewedKeyDetector:
    """Detect skewed keys (see ``crowded_keys``) for all joins in a job from one sample per table.

    Detection is lazy, so it costs nothing if every join is broadcast. On first use, the tables are
    sampled concurrently and all their keys are counted in a single aggregation.
    """

    def __init__(self):
        self._questions: list[tuple[KeptSample, tuple[str, ...]]] = []
        self._answers, self._counting = None, Lock()

    def sample(
        self, rows: DataFrame, keys: Sequence[Sequence[str]], *extra_cols: str
    ) -> "KeptSample":
        """Register a table and its join ``keys``. Call this before any join triggers detection."""
        sample = KeptSample(rows, list(dict.fromkeys(chain(*keys, extra_cols))), self)
        self._questions += [(sample, tuple(key)) for key in keys]
        return sample

    def crowded_keys(self, sample: "KeptSample", key: Sequence[str]) -> list[Row]:
        """Return the skewed values of a join key registered for ``sample``."""
        with self._counting:
            if self._answers is None:
                self._answers = self._count(sample.source.sparkSession)
        index = self._questions.index((sample, tuple(key)))
        skewed_rows = (row for row in self._answers if row.question == index)
        return [Row(**{name: row[name] for name in key}) for row in skewed_rows]

    def _count(self, spark: SparkSession) -> list[Row]:
        def select_sampled_keys(index: int) -> DataFrame:
            sample, key = self._questions[index]
            threshold = lit(max(sample.n_rows / get_parallelism(spark) / 2, 1.0)).alias(
                "limit"
            )
            return sample.rows.select(lit(index).alias("question"), threshold, *key)

        key_dfs = map_concurrently(
            spark, select_sampled_keys, range(len(self._questions))
        )
        keys = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), key_dfs)
        counts = reduce_partitions(
            keys.groupBy(*keys.columns).agg(count("*").alias("n_sampled"))
        )
        return counts.filter(col("n_sampled") > col("limit")).collect()


class KeptSample:
    """A lazily materialized sample of selected columns that lets several joins share one scan."""

    def __init__(
        self, rows: DataFrame, columns: Sequence[str], detector: SkewedKeyDetector
    ):
        self.source = rows
        self._columns = columns
        self._census = detector
        self._kept, self._drawing = None, Lock()

    @property
    def rows(self) -> DataFrame:
        """The sampled rows."""
        return self._drawn()[0]

    @property
    def n_rows(self) -> int:
        """The number of sampled rows."""
        return self._drawn()[1]["n_rows"]

    def crowded_keys(self, keys: Sequence[str]) -> list[Row]:
        """Return the source's skewed keys from the shared detector."""
        return self._census.crowded_keys(self, keys)

    def thinned(self, fraction: float) -> DataFrame:
        """Sample ``fraction`` of the source.

        Small fractions reuse the materialized sample to avoid rescanning a large source.
        """
        if fraction < SAMPLED_ROWS:
            return self.rows.sample(fraction / SAMPLED_ROWS, seed=1)
        return self._sampled(fraction)

    def _drawn(self) -> tuple[DataFrame, dict]:
        with self._drawing:
            if self._kept is None:
                sampled = self._sampled(SAMPLED_ROWS)
                self._kept = materialize_with_metrics(sampled, n_rows=count("*"))
            return self._kept

    def _sampled(self, fraction: float) -> DataFrame:
        return self.source.select(*self._columns).sample(fraction, seed=0)


class Bucketed(NamedTuple):
    """A table bucketed by ``key``, except for rows with the skewed values listed in ``crowded``.

    ``rows`` is a plain scan of the full table, and ``even`` is the bucketed part.
    """

    rows: DataFrame
    even: DataFrame
    key: str
    crowded: Sequence[str | None]

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Bucketed":
        """Apply a row-wise transformation, which must preserve the bucket key."""
        return self._replace(rows=func(self.rows), even=func(self.even))


def to_dataframe(table: DataFrame | Bucketed) -> DataFrame:
    """Return the full table as a DataFrame, whether or not it is bucketed."""
    return table.rows if isinstance(table, Bucketed) else table


def null_safe_isin(key: str, values: Collection[str | None]) -> Column:
    """Check whether ``key`` is in ``values``, which may include null. The result is never null."""
    is_in_values = col(key).isin(sorted(value for value in values if value is not None))
    return (
        col(key).isNull() | is_in_values
        if None in values
        else col(key).isNotNull() & is_in_values
    )


def row_multiplicity(rows: DataFrame) -> Column:
    """Return each row's copy count: the ``COPIES`` column if present, otherwise 1."""
    return col(COPIES) if COPIES in rows.columns else lit(1).cast("long")


def select_with_counts(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns``, keeping the ``COPIES`` column if present."""
    return rows.select(*columns, *{COPIES}.intersection(rows.columns))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    spread_by: Sequence[str] = (),
    left_sources: Sequence[DataFrame | KeptSample] = (),
    right_source: KeptSample | None = None,
    right_is_unique: bool = False,
    fold_copies: bool = False,
) -> DataFrame:
    """Perform an inner or left join, salting skewed keys on either side to spread them over tasks.

    Each row with a skewed key gets one salt, and its matches are replicated for every salt.
    Sampling only affects partitioning: undetected keys are still joined correctly.

    The salt is a hash of the partition ID, which separates even exact duplicates, and the left
    columns ``spread_by``. It is not random, so a retried task routes its rows the same way. It is
    returned as the last column, ``salt``, for use in a downstream join's ``spread_by``.

    Sampling a derived input would run its shuffles twice. To avoid that, pass ``left_sources`` with
    a similar key distribution, or set ``right_is_unique``. ``right_source`` must be a sample of
    the right side itself.

    With ``fold_copies``, the result has a ``COPIES`` column: duplicate right rows are counted and
    joined once instead of each being paired with every matching left row. This applies to every
    key, sampled or not, and adds no extra shuffle to a shuffle join.
    """

    def find_skewed_keys(source: DataFrame | KeptSample) -> list[Row]:
        is_sample = isinstance(source, KeptSample)
        return source.crowded_keys(keys) if is_sample else crowded_keys(source, keys)

    left_skewed_keys = right_skewed_keys = []
    is_broadcast = is_broadcastable(
        right.withColumn(COPIES, row_multiplicity(right)) if fold_copies else right
    )
    if not is_broadcast:
        left_inputs = list(left_sources) or [left]
        right_inputs = [] if right_is_unique else [right_source or right]
        keys_by_input = map_concurrently(
            left.sparkSession, find_skewed_keys, left_inputs + right_inputs
        )
        left_skewed_keys = list(chain(*keys_by_input[: len(left_inputs)]))
        right_skewed_keys = [
            key
            for key in chain(*keys_by_input[len(left_inputs) :])
            if None not in tuple(key)
        ]

    def join(rows: DataFrame, matches: DataFrame, on: list[str]) -> DataFrame:
        if not fold_copies:
            return rows.join(matches, on, how)
        # In both cases, counting duplicates reuses the join's partitioning and adds no shuffle.
        partitioned = matches.coalesce(1) if is_broadcast else matches.repartition(*on)
        return _join_with_counts(rows, partitioned, on, how)

    if not left_skewed_keys and not right_skewed_keys:
        return join(left, right, list(keys)).withColumn("salt", lit(0))

    key_schema = left.select(*keys).schema.toNullable()
    left_is_skewed = _key_isin(left_skewed_keys, key_schema)
    right_is_skewed = _key_isin(right_skewed_keys, key_schema) & ~left_is_skewed
    n_salts = get_parallelism(left.sparkSession) * _SALTS_PER_TASK
    if fold_copies:
        right = _count_copies(right, left_is_skewed)
    else:
        for key in set(left_skewed_keys) & set(right_skewed_keys):
            log.warning(
                "%s is crowded on both sides of a join, so its rows multiply",
                key.asDict(),
            )

    def add_salt(
        rows: DataFrame, is_skewed: Column, is_replicated: Column, *hash_cols: str
    ) -> DataFrame:
        salt = when(
            is_skewed, pmod(F.hash(spark_partition_id(), *hash_cols), n_salts)
        ).otherwise(0)
        max_salt = when(is_replicated, n_salts - 1).otherwise(col("salt"))
        return rows.withColumn("salt", salt).withColumn(
            "salt", explode(sequence("salt", max_salt))
        )

    joined = join(
        add_salt(left, left_is_skewed, right_is_skewed, *spread_by),
        add_salt(right, right_is_skewed, left_is_skewed).withColumn(
            "matched", lit(True)
        ),
        [*keys, "salt"],
    )
    # Drop unmatched replicas: a key skewed on the right has matches, but maybe not for every salt.
    filtered = joined.filter(col("matched") | ~right_is_skewed)
    return filtered.select(*filtered.drop("salt", "matched").columns, "salt")


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a table with one row per key, broadcasting it if small and salting otherwise."""
    materialized, can_broadcast = materialize_and_check_size(summary)
    if can_broadcast:
        return rows.join(broadcast(materialized), list(keys), how)
    return salted_join(rows, materialized, keys, how, right_is_unique=True).drop("salt")


def bucketed_join(
    left: Bucketed, right: Bucketed, how: str, fold_copies: bool = False
) -> DataFrame:
    """Join two tables bucketed by the join key, with the same semantics as ``salted_join``.

    Matching buckets are joined without shuffling or sampling. Only keys that either table lists as
    skewed are shuffled and salted.
    """
    keys = [left.key]
    skewed_keys = {*left.crowded, *right.crowded}
    is_skewed = null_safe_isin(left.key, skewed_keys)
    unskewed_left = left.even.filter(~is_skewed) if skewed_keys else left.even
    joined = (_join_with_counts if fold_copies else _plain_join)(
        unskewed_left, right.even, keys, how
    )
    joined = joined.withColumn("salt", lit(0))
    if not skewed_keys:
        return joined
    skewed_dfs = (side.rows.filter(is_skewed) for side in (left, right))
    return joined.unionByName(
        salted_join(*skewed_dfs, keys, how, fold_copies=fold_copies)
    )


def _plain_join(
    rows: DataFrame, matches: DataFrame, on: list[str], how: str
) -> DataFrame:
    return rows.join(matches, on, how)


def _join_with_counts(
    rows: DataFrame, matches: DataFrame, on: list[str], how: str
) -> DataFrame:
    match_counts = folded(matches).withColumnRenamed(COPIES, "n_matches")
    copies = row_multiplicity(rows) * coalesce("n_matches", lit(1))
    return rows.join(match_counts, on, how).withColumn(COPIES, copies).drop("n_matches")


def folded(rows: DataFrame) -> DataFrame:
    """Deduplicate rows, recording each distinct row's total count in ``COPIES``."""
    return rows.groupBy(*rows.drop(COPIES).columns).agg(
        F.sum(row_multiplicity(rows)).alias(COPIES)
    )


def expand_copies(rows: DataFrame) -> DataFrame:
    """Repeat each row ``COPIES`` times, in chunks to bound array size. Counts must be positive."""
    n_remaining = explode(sequence(col(COPIES), lit(1), lit(-_COPIES_PER_ARRAY)))
    copy_no = explode(sequence(lit(1), least(COPIES, lit(_COPIES_PER_ARRAY))))
    return rows.withColumn(COPIES, n_remaining).withColumn(COPIES, copy_no).drop(COPIES)


def negate_counts(rows: DataFrame) -> DataFrame:
    """Negate the copy counts to produce retractions of the given rows."""
    return rows.withColumn(COPIES, -row_multiplicity(rows))


def consolidate_counts(rows: DataFrame) -> DataFrame:
    """Sum the copy counts per distinct row and drop rows whose net count is zero."""
    return folded(rows).filter(col(COPIES) != 0)


def _count_copies(rows: DataFrame, condition: Column) -> DataFrame:
    """Deduplicate and count rows matching ``condition`` before they are replicated for every salt.

    Other rows are not shuffled.
    """
    deduplicated = folded(rows.filter(condition))
    return (
        rows.filter(~condition)
        .withColumn(COPIES, row_multiplicity(rows))
        .unionByName(deduplicated)
    )


def _key_isin(keys: Sequence[Row], key_schema: StructType) -> Column:
    literals = [_literal(key).cast(key_schema) for key in dict.fromkeys(keys)]
    return struct(*key_schema.names).isin(literals) if keys else lit(False)


def _literal(value: object) -> Column:
    return struct(*map(_literal, value)) if isinstance(value, Row) else lit(value)


def is_broadcastable(rows: DataFrame) -> bool:
    """Check whether the estimated size of ``rows`` is within Spark's auto-broadcast threshold."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )

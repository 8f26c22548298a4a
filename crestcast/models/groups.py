"""Per-series training and forecasting with NumPy learners.

Each group is loaded into memory, so it must be a single series or have had its size checked.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crestcast.operators.features import FEATURES, LABEL
from crestcast.runtime import get_parallelism
from crestcast.schemas import DOUBLE, POOL_KEYS, build_schema

_MAX_KEYS_PER_BATCH = 64

# There are few GPU types regardless of trace size, so any additional partitions would be empty.
_MAX_POOL_TASKS = 64


class Sample(NamedTuple):
    """One group's training features and labels, plus all its rows and their feature matrix."""

    x: np.ndarray
    y: np.ndarray
    rows: pa.Table
    all_x: np.ndarray


# Takes a batch of samples and returns any number of results per sample, keyed by column name.
Learner = Callable[[Sequence[Sample]], Iterable[tuple[Sample, Mapping]]]


def repartition_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key across all cores. Size-based partitioning gives too few tasks for fits."""
    n_partitions = get_parallelism(df.sparkSession)
    if tuple(keys) == POOL_KEYS:
        n_partitions = min(n_partitions, _MAX_POOL_TASKS)
    return df.repartition(n_partitions, *keys)


def to_matrix(table: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Convert the given columns to a float64 matrix of shape (n_rows, n_columns)."""
    return np.column_stack([np.asarray(table[name], dtype=float) for name in columns])


def split_batches_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split each batch by ``key``, which must be a non-null, low-cardinality string column."""
    for batch in batches:
        encoded = batch[key].dictionary_encode()
        for index, group in enumerate(encoded.dictionary.to_pylist()):
            yield group, batch.filter(np.asarray(encoded.indices) == index)


def fit_per_group(
    train: DataFrame,
    keys: Sequence[str],
    learner: Learner,
    model_schema: StructType,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
) -> DataFrame:
    """Fit ``learner`` on each group and return the models with their key columns."""
    schema = StructType([*train.select(*keys).schema, *model_schema])
    arrow_schema = to_arrow_schema(schema)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in _iter_complete_groups(batches, keys):
            results = learner(
                [_build_sample(rows, rows, features, label) for rows in groups]
            )
            models = [
                {key: s.rows[key][0].as_py() for key in keys} | model
                for s, model in results
            ]
            yield pa.RecordBatch.from_pylist(models, arrow_schema)

    partitioned = repartition_by_key(
        train.select(*keys, *features, label), keys
    ).sortWithinPartitions(*keys)
    return partitioned.mapInArrow(fit_partition, schema)


def forecast_per_group(
    split: DataFrame,
    keys: Sequence[str],
    forecaster: Learner,
    metadata_schema: StructType,
    passthrough_cols: Sequence[str] = (),
    variants: Sequence[str] = (),
) -> DataFrame:
    """Fit on each group's training rows and forecast all its rows, in a single pass.

    Returns the keys, ``passthrough_cols``, the forecaster's ``metadata_schema`` columns,
    ``is_test``, ``actual`` and ``forecast``. Groups without training rows are dropped. Each value
    of the ``variants`` columns, such as a fold number, is fitted separately but stays in its key's
    partition.
    """
    group_cols = [*keys, *variants]
    output_cols = [*group_cols, *passthrough_cols]
    forecast_fields = [
        split.schema["is_test"],
        *build_schema(actual=DOUBLE, forecast=DOUBLE),
    ]
    schema = StructType(
        [*split.select(output_cols).schema, *metadata_schema, *forecast_fields]
    )
    arrow_schema = to_arrow_schema(schema)

    def build_output_table(sample: Sample, result: Mapping) -> pa.Table:
        columns = {name: sample.rows[name] for name in (*output_cols, "is_test")}
        columns |= {
            name: pa.repeat(result[name], len(sample.rows))
            for name in metadata_schema.names
        }
        columns |= {"actual": sample.rows[LABEL], "forecast": result["forecast"]}
        return pa.table(columns, schema=arrow_schema)

    def forecast_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for groups in _iter_complete_groups(batches, group_cols):
            table_pairs = [
                (rows.filter(pc.invert(rows["is_test"])), rows) for rows in groups
            ]
            if samples := [
                _build_sample(*pair, FEATURES, LABEL)
                for pair in table_pairs
                if len(pair[0])
            ]:
                outputs = [
                    build_output_table(*result) for result in forecaster(samples)
                ]
                yield from pa.concat_tables(outputs).combine_chunks().to_batches()

    partitioned = repartition_by_key(
        split.select(*output_cols, "is_test", *FEATURES, LABEL), keys
    )
    return partitioned.sortWithinPartitions(group_cols).mapInArrow(
        forecast_partition, schema
    )


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[list[pa.Table]]:
    """Yield lists of complete groups from batches sorted by key, roughly one batch at a time."""
    pending = []
    for batch in batches:
        rows = pa.concat_tables([*pending, pa.Table.from_batches([batch])])
        key_changes = [
            np.asarray(pc.not_equal(rows[key][1:], rows[key][:-1])) for key in keys
        ]
        group_starts = [0, *np.flatnonzero(np.any(key_changes, axis=0)) + 1]
        pending = [rows[group_starts[-1] :]]
        complete_groups = [rows[start:end] for start, end in pairwise(group_starts)]
        for offset in range(0, len(complete_groups), _MAX_KEYS_PER_BATCH):
            yield complete_groups[offset : offset + _MAX_KEYS_PER_BATCH]
    if pending:
        yield pending


def _build_sample(
    train: pa.Table, rows: pa.Table, features: Sequence[str], label: str
) -> Sample:
    # Sort the training rows so that the fit is deterministic regardless of shuffle order.
    values = to_matrix(train, [*features, label])
    values = values[np.lexsort(values.T)]
    return Sample(values[:, :-1], values[:, -1], rows, to_matrix(rows, features))

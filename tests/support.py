"""Helpers for building small test inputs and comparing results."""

import io
import os
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.pandas.types import to_arrow_schema

from crestcast import runtime
from crestcast.operators import skew
from crestcast.runtime import configured
from crestcast.schemas import TABLE_SCHEMAS
from crestcast.sources.stored import BatchLog

# Monday 2025-03-03 00:00 in Asia/Shanghai, in epoch seconds.
MONDAY = 1_740_931_200

SPARK_ERRORS = (PySparkException, Py4JJavaError)


def sample_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def from_epoch(seconds: float) -> datetime:
    """Convert epoch seconds to a UTC datetime."""
    return datetime.fromtimestamp(seconds, UTC)


def bucket(index: int) -> datetime:
    """Return the start time of the 30-minute bucket at ``index``, counting from ``MONDAY``."""
    return from_epoch(MONDAY + 1800 * index)


def add_file(folder: Path, table: str, rows: Iterable[Mapping] | pa.Table) -> None:
    """Append one Parquet file to a table. Columns missing from a row are null."""
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table]))
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(rows, table_dir / f".{name}")
    (table_dir / f".{name}").rename(table_dir / name)


def write_tables(folder: Path, **tables: Iterable[Mapping] | pa.Table) -> str:
    """Write all tables to ``folder`` and return its path. Unspecified tables are empty."""
    for table in TABLE_SCHEMAS:
        add_file(folder, table, tables.get(table, []))
    return str(folder)


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each file under ``folder``."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


@contextmanager
def planned_as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-input plans: sample for skew and disable broadcasts and partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, settings), patch.object(runtime, "BROADCAST_BYTES", -1):
        yield


@contextmanager
def planned_as_if_crowded(spark: SparkSession) -> Iterator[None]:
    """Force salting and duplicate pre-aggregation for the most frequent keys of every join.

    Skew detection would otherwise miss these keys in a small sample.
    """

    def get_top_keys(table, keys, fraction=None):
        counts_df = table.groupBy(table.columns).count().orderBy(desc("count"), *keys)
        return counts_df.select(keys).take(12)

    full_table_patch = patch.multiple(skew, crowded_keys=get_top_keys, SAMPLED_ROWS=1.0)
    sample_patch = patch.object(
        skew.KeptSample,
        "crowded_keys",
        lambda sample, keys: get_top_keys(sample.rows, keys),
    )
    with planned_as_if_large(spark), full_table_patch, sample_patch:
        yield


class Stopped(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stop_at(table: str, label: str = "", after_writing: bool = False) -> Iterator[None]:
    """Simulate a crash when writing a batch whose label starts with ``label`` to ``table``."""
    original_write = BatchLog._write

    def write_or_crash(self, batch, batch_label):
        is_target = self.path.endswith(f"/{table}") and batch_label.startswith(label)
        if after_writing or not is_target:
            original_write(self, batch, batch_label)
        if is_target:
            raise Stopped

    with patch.object(BatchLog, "_write", write_or_crash):
        yield


def run_sql(sql: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query over the tables in ``data_dir`` and any ``extra_tables``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table)
        for name, rows in extra_tables.items():
            connection.register(name, rows)
        return pa.table(connection.sql(sql).arrow())


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as text."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the final plan of every query run in the block, including checkpoints and writes."""
    store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_next_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = store.executionsList()
        return 0 if executions.isEmpty() else executions.last().executionId() + 1

    first_id = get_next_execution_id()
    yield plans
    entries = map(store.execution, range(first_id, get_next_execution_id()))
    plans.extend(
        entry.get().physicalPlanDescription() for entry in entries if entry.isDefined()
    )


def get_shuffles(plans: Iterable[str]) -> list[str]:
    """Return the input columns and partitioning of each shuffle that ran in ``executed_plans``."""
    shuffles = []
    for plan in plans:
        executed_ids = re.findall(
            r"\bExchange \((\d+)\)", plan.partition("== Initial Plan ==")[0]
        )
        details_by_id = dict(
            re.findall(r"\((\d+)\) Exchange\n(Input .*\nArguments: .*)", plan)
        )
        shuffles += [details_by_id[exchange_id] for exchange_id in executed_ids]
    return shuffles


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with timestamps in UTC."""
    table = _sort_table(df.select(*columns or df.columns).toArrow())
    return list(zip(*table.to_pydict().values()))


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order, with 1e-9 float tolerance."""
    got, want = (
        _sort_table(side.toArrow() if isinstance(side, DataFrame) else side)
        for side in (actual, expected)
    )
    assert [(c.name, c.type) for c in got.schema] == [
        (c.name, c.type) for c in want.schema
    ]
    assert got.num_rows == want.num_rows
    for name in got.column_names:
        if pa.types.is_floating(got[name].type):
            assert got[name].is_null().equals(want[name].is_null()), name
            np.testing.assert_allclose(
                got[name], want[name], rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert got[name].to_pylist() == want[name].to_pylist(), name


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, then by floats rounded to ignore floating-point error."""
    columns, exact_keys, rounded_keys = {}, {}, {}
    for name, values in zip(table.column_names, table.columns):
        is_timestamp = pa.types.is_timestamp(values.type)
        columns[name] = (
            values.cast(pa.timestamp("us", "UTC")) if is_timestamp else values
        )
        if pa.types.is_floating(values.type):
            rounded_keys[name] = np.arcsinh(values).round(8)
        else:
            exact_keys[name] = values
    sort_keys = pa.table(exact_keys | rounded_keys)
    order = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    return pa.table(columns).take(order)

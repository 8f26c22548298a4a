"""Read and write cluster trace exports: headerless CSV with one record kind per file."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    raise_error,
    size,
    struct,
    to_csv,
    when,
)

from crestcast.functions.records import (
    matches_schema,
    is_bad_number,
    split_fields,
    null_if_missing,
    unquoted_fields,
)
from crestcast.runtime import map_concurrently
from crestcast.schemas import DOUBLE, TRACE_SCHEMAS
from crestcast.sources import storage
from crestcast.sources.tables import Tables

# Quotes are doubled rather than escaped with a backslash, and whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Names may contain newlines, so exported files are not splittable. This bounds the input per task.
_RECORDS_PER_FILE = 1_000_000


class TraceFiles(Tables):
    """The five trace tables, read from a folder of CSV files. A malformed line fails the job.

    Every scan revalidates the lines and casts only the columns it needs. To quarantine malformed
    lines, or to run several jobs on the same files, load them with ``plans.ingest`` first.
    """

    def _scan(self, table: str) -> DataFrame:
        kind = table.removeprefix("trace_")
        if storage.is_managed_output(self.spark, self.folder, f"{kind}.csv"):
            return _scan_export(self.spark, self.folder, kind)
        return scan_trace(self.spark, self.folder, kind)

    def _buckets(self, df: DataFrame, table: str) -> None:
        """Return None: CSV files are not bucketed, even if ingested tables share their folder."""


def read_lines(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Read the raw lines of one trace kind as ``file_kind`` and ``line_text``.

    Jobs are read from any file or folder matching ``*job*.csv``, ``*job*.csv.gz`` or
    ``file_kind=jobs``. The other kinds follow the same convention.
    """
    stem = kind.removesuffix("s")
    pattern = f"{folder}/{{*{stem}*.csv,*{stem}*.csv.gz,file_kind={kind}}}"
    paths = [f"{folder}/{name}" for name in storage.glob_names(spark, pattern)]
    if not paths:
        raise FileNotFoundError(
            f"{folder} holds no {kind}: expected a name like *{stem}*.csv"
        )
    lines = spark.read.text(paths)
    return lines.select(lit(kind).alias("file_kind"), col("value").alias("line_text"))


def scan_trace(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Read one trace kind with its schema, skipping blank lines and failing on malformed ones."""
    line = col("line_text")
    error = concat(
        lit(f"not a record of {kind}; 'ingest' sets such lines aside: "), line
    )
    is_record = (
        when(line == "", False)
        .when(_matches_trace_schema(kind), True)
        .otherwise(raise_error(error))
    )
    return _parse_records(read_lines(spark, folder, kind).filter(is_record), kind)


def _scan_export(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Read an export written by ``land_traces``, preserving empty, "NA" and multiline names."""
    path = f"{folder}/{kind}.csv"
    if not storage.is_finished(spark, path):
        raise FileNotFoundError(f"{path} was not written to its end")
    # With the default nullValue, the reader would also parse a quoted empty string as null.
    reader = spark.read.schema(TRACE_SCHEMAS[kind]).options(
        **CSV_DIALECT, nullValue="\0"
    )
    return reader.csv(path, multiLine=True, lineSep="\n", mode="FAILFAST")


def accepted_rows(lines: DataFrame, kind: str) -> DataFrame:
    """Parse the lines of ``kind`` that match its schema, keeping extra columns like a line ID."""
    return _parse_records(
        lines.filter((col("file_kind") == kind) & _matches_trace_schema(kind)), kind
    )


def rejected_lines(
    lines: DataFrame, kinds: Sequence[str] = tuple(TRACE_SCHEMAS)
) -> DataFrame:
    """Return lines that fail schema validation, with ``n_fields``, ``reason`` and ``bad_column``.

    The reason is ``field_count`` if the number of fields is wrong, otherwise ``bad_number``. Blank
    lines are ignored.
    """
    n_fields = size("fields")
    field_count_matches = n_fields == _case_by_kind(
        {kind: lit(len(TRACE_SCHEMAS[kind])) for kind in kinds}
    )
    bad_column = _case_by_kind({kind: _first_numeric_error(kind) for kind in kinds})
    is_malformed = (col("line_text") != "") & ~_case_by_kind(
        {kind: _matches_trace_schema(kind) for kind in kinds}
    )
    return _with_fields(
        lines.filter(col("file_kind").isin(*kinds) & is_malformed)
    ).select(
        *lines.columns,
        n_fields.alias("n_fields"),
        when(field_count_matches, "bad_number")
        .otherwise("field_count")
        .alias("reason"),
        when(field_count_matches, bad_column).alias("bad_column"),
    )


def _matches_trace_schema(kind: str) -> Column:
    return matches_schema(col("line_text"), TRACE_SCHEMAS[kind])


def _with_fields(
    lines: DataFrame, split: Callable[[Column], Column] = split_fields
) -> DataFrame:
    # Use explode so each line is split once; a plain column would be inlined into every filter.
    return lines.withColumn("fields", explode(array(split(col("line_text")))))


def _parse_records(lines: DataFrame, kind: str) -> DataFrame:
    extra_cols = [
        name for name in lines.columns if name not in ("file_kind", "line_text")
    ]
    typed_cols = [
        null_if_missing(get("fields", i)).try_cast(field.dataType).alias(field.name)
        for i, field in enumerate(TRACE_SCHEMAS[kind])
    ]
    return _with_fields(lines, unquoted_fields).select(*extra_cols, *typed_cols)


def _first_numeric_error(kind: str) -> Column:
    errors = [
        when(is_bad_number(get("fields", i)), field.name)
        for i, field in enumerate(TRACE_SCHEMAS[kind])
        if field.dataType == DOUBLE
    ]
    return coalesce(*errors)


def _case_by_kind(exprs_by_kind: Mapping[str, Column]) -> Column:
    cases = [
        when(col("file_kind") == kind, expr) for kind, expr in exprs_by_kind.items()
    ]
    return coalesce(*cases)


def to_csv_line() -> Column:
    """Serialize a trace row as a CSV line."""
    return to_csv(struct("*"), CSV_DIALECT)


def land_lines(lines: DataFrame, folder: str) -> str:
    """Write raw lines partitioned by kind, unless already up to date, and return their folder."""
    spark = lines.sparkSession
    landing_dir = f"{folder}/delivery"
    version = storage.compute_version(lines)
    if not storage.is_finished(spark, landing_dir, version):
        filtered_df = lines.filter(
            col("file_kind").isin(*TRACE_SCHEMAS) & col("line_text").isNotNull()
        )
        writer = storage.get_overwrite_writer(
            filtered_df.select("file_kind", "line_text"), folder, "delivery"
        )
        writer.save(format="text", partitionBy="file_kind")
        storage.write_version_marker(spark, landing_dir, version)
    for kind in TRACE_SCHEMAS:
        storage.make_folder(spark, f"{landing_dir}/file_kind={kind}")
    return landing_dir


def land_traces(traces: Tables, folder: str) -> str:
    """Export the five trace tables as CSV and return the landing folder.

    A kind is skipped if its export is up to date or a user-supplied file exists at its path.
    """
    spark = traces.spark
    landing_dir = f"{folder}/landing"

    def export_trace(kind: str) -> None:
        path = f"{landing_dir}/{kind}.csv"
        if storage.is_file(spark, path):
            return
        df = traces[f"trace_{kind}"]
        if not storage.is_finished(spark, path, version := storage.compute_version(df)):
            writer = storage.get_overwrite_writer(df, landing_dir, f"{kind}.csv")
            writer.save(
                format="csv", maxRecordsPerFile=_RECORDS_PER_FILE, **CSV_DIALECT
            )
            storage.write_version_marker(spark, path, version)

    map_concurrently(spark, export_trace, TRACE_SCHEMAS)
    return landing_dir

"""Utilities for managing output folders and writing tables.

All paths use the Hadoop FileSystem API, so any storage that Spark can write to is supported.
"""

import hashlib
import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from crestcast.runtime import get_checkpoint_root, map_concurrently


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a unique path in shared scratch space."""
    return output_dir or f"{get_checkpoint_root(spark)}/output-{uuid.uuid4().hex}"


class ScratchFolder:
    """A unique folder in shared scratch space for a temporary table."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path = resolve_output_folder(spark, None)

    @property
    def path(self) -> str:
        """The folder path. It is always generated, so deleting it cannot affect user data."""
        return self._path

    def remove(self) -> None:
        """Recursively delete the folder."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self._path)
        fs.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def compute_version(*inputs: object) -> str:
    """Return a short hash of an output's inputs: scanned tables, other versions or settings.

    A DataFrame is fingerprinted by its input files' names, sizes and modification times, which
    avoids reading them. If it has no input files, its rows are hashed instead.
    """

    def compute_fingerprint(df: DataFrame) -> list:
        if files := df.inputFiles():
            return sorted(_list_file_metadata(df.sparkSession, files))
        return list(
            df.agg(count("*"), F.sum(xxhash64("*").cast("decimal(38, 0)"))).first()
        )

    fingerprints = [
        compute_fingerprint(item) if isinstance(item, DataFrame) else item
        for item in inputs
    ]
    return hashlib.sha256(repr(fingerprints).encode()).hexdigest()[:16]


def _list_file_metadata(
    spark: SparkSession, uris: Sequence[str]
) -> Iterator[tuple[str, str, int, int]]:
    """Yield each file's folder, name, size and modification time, listing each folder once."""
    requested_files = {tuple(unquote(uri).rsplit("/", 1)) for uri in uris}
    for folder in {folder for folder, _ in requested_files}:
        fs, hadoop_path = _get_fs_and_path(spark, folder)
        for status in fs.listStatus(hadoop_path):
            if (file_key := (folder, status.getPath().getName())) in requested_files:
                yield *file_key, status.getLen(), status.getModificationTime()


def is_finished(spark: SparkSession, folder: str, version: str | None = None) -> bool:
    """Return whether the write to ``folder`` completed and matches ``version``, if given."""
    name = "_SUCCESS" if version is None else f"_VERSION-{version}"
    fs, marker = _get_fs_and_path(spark, f"{folder}/{name}")
    return fs.exists(marker)


def write_version_marker(spark: SparkSession, folder: str, version: str) -> None:
    """Record a completed output's version. Overwriting the output removes the marker."""
    fs, marker = _get_fs_and_path(spark, f"{folder}/_VERSION-{version}")
    fs.createNewFile(marker)


def write_metadata(spark: SparkSession, path: str, metadata: Mapping) -> None:
    """Write output metadata to a JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as file:
        file.write(json.dumps(metadata).encode())


def read_metadata(spark: SparkSession, path: str) -> dict | None:
    """Read the JSON written by ``write_metadata``, or return None if it is missing or empty."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.isFile(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as file:
        return json.loads(bytes(file.readAllBytes()) or "null")


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a regular file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the files and folders matching a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().getName() for status in fs.globStatus(hadoop_path) or []
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def _marker_path(folder: str, name: str) -> str:
    return f"{folder}/.{name}.crestcast"


def is_managed_output(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether ``name`` in ``folder`` is a folder written via ``get_overwrite_writer``."""
    fs, marker = _get_fs_and_path(spark, _marker_path(folder, name))
    return fs.exists(marker) and not is_file(spark, f"{folder}/{name}")


def get_overwrite_writer(df: DataFrame, folder: str, name: str) -> DataFrameWriter:
    """Return a writer for ``name`` in ``folder`` that overwrites only this library's output.

    A hidden marker file next to the output records ownership. If the path exists without one, such
    as an input table in the same folder, ``FileExistsError`` is raised to prevent data loss.
    """
    fs, marker = _get_fs_and_path(df.sparkSession, _marker_path(folder, name))
    _, target = _get_fs_and_path(df.sparkSession, f"{folder}/{name}")
    if not fs.exists(marker):
        if fs.exists(target):
            raise FileExistsError(
                f"{folder}/{name} is not an earlier output; use another folder"
            )
        fs.createNewFile(marker)
    return df.write.mode("overwrite").option("path", f"{folder}/{name}")


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` to ``<name>.parquet``, overwriting previous output, and read it back."""
    get_overwrite_writer(df, folder, f"{name}.parquet").save(format="parquet")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}.parquet")


def write_once(
    spark: SparkSession,
    build: Callable[[], DataFrame],
    folder: str,
    name: str,
    version: str,
) -> DataFrame:
    """Read ``<name>.parquet``, building it first unless this ``version`` is already complete."""
    path = f"{folder}/{name}.parquet"
    if is_finished(spark, path, version):
        return spark.read.parquet(path)
    written_df = write_table(build(), folder, name)
    write_version_marker(spark, path, version)
    return written_df


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write independent tables concurrently with ``write_table``."""
    written_dfs = map_concurrently(
        spark, lambda name: write_table(tables[name], folder, name), tables
    )
    return dict(zip(tables, written_dfs))

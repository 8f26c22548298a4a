"""Best-fit packing of documents into training sequences, with related documents in separate bins."""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType

from crestcast.llm.frames import staged
from crestcast.runtime import get_parallelism

# bin_id = group number * _BINS_PER_GROUP + bin number within the group.
_BINS_PER_GROUP = 1 << 32
_MAX_SEQUENCE_LENGTH = 4096

_DOCUMENT_COLUMNS = ["doc_id", "source", "cluster", "doc_tokens"]
_PIECE_COLUMNS = [*_DOCUMENT_COLUMNS, "copy_no", "piece_no"]


class _Bin(NamedTuple):
    """An open bin, ordered by remaining capacity, with bitmasks of its sources and clusters."""

    residual: int
    number: int
    sources: int
    clusters: int


def pack_best_fit(
    pieces: Iterable[tuple[int, int, int]], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield the bin number and offset for each ``(size, source_bit, cluster_bit)`` piece.

    Each piece goes into the fullest bin that fits it and contains neither its source nor its
    cluster, or into a new bin if none qualifies. Ties go to the oldest bin.
    """
    open_bins, n_bins = [], 0
    for size, source_bit, cluster_bit in pieces:
        for i in range(bisect_left(open_bins, (size,)), len(open_bins)):
            candidate = open_bins[i]
            if not (candidate.sources & source_bit or candidate.clusters & cluster_bit):
                del open_bins[i]
                break
        else:
            candidate = _Bin(capacity, n_bins, 0, 0)
            n_bins = n_bins + 1
        yield candidate.number, capacity - candidate.residual
        if candidate.residual > size:
            sources = candidate.sources | source_bit
            clusters = candidate.clusters | cluster_bit
            insort(
                open_bins,
                _Bin(candidate.residual - size, candidate.number, sources, clusters),
            )


def pack_documents(
    docs: DataFrame, capacity: int = 2048, group_pieces: int = 4096
) -> DataFrame:
    """Pack documents into bins of ``capacity`` tokens, with no source or cluster repeated in a bin.

    ``docs`` must have ``doc_id``, ``n_tokens``, ``source`` and ``cluster`` (the duplicate cluster);
    other columns are ignored. Only documents longer than ``capacity`` are split, into full bins and
    a remainder. Returns one row per piece with ``doc_id``, ``source``, ``cluster``, ``doc_tokens``,
    ``copy_no``, ``piece_no``, ``token_start`` (its offset in the document), ``n_tokens``,
    ``bin_id`` and ``bin_offset``.

    A null source or cluster never conflicts. A document with a zero or null token count gets one
    row with a null bin. Duplicate rows are each packed under their own ``copy_no``. Very long
    documents simply produce more pieces, and empty input produces no rows.

    Pieces are hash-partitioned into groups of about ``group_pieces``, and each group is packed by
    one task using best-fit decreasing. Every group therefore reflects the corpus distribution, even
    with skewed sources or clusters, and the result does not depend on input partitioning.
    """
    if capacity < 1:
        raise ValueError("a bin must hold at least one token")
    doc_tokens = greatest(col("n_tokens").cast("long"), lit(0)).alias("doc_tokens")
    doc_counts = staged(
        docs.select("doc_id", "source", "cluster", doc_tokens)
        .groupBy(*_DOCUMENT_COLUMNS)
        .count()
    )
    n_pieces = greatest(ceil(col("doc_tokens") / capacity), lit(1))
    total_pieces = doc_counts.agg(F.sum(col("count") * n_pieces)).first()[0] or 1

    copies = _replicate_rows(doc_counts, col("count"), "copy_no")
    token_start = col("piece_no") * capacity
    pieces = _replicate_rows(copies, n_pieces, "piece_no").select(
        *_PIECE_COLUMNS,
        token_start.alias("token_start"),
        least(col("doc_tokens") - token_start, lit(capacity)).alias("n_tokens"),
    )
    schema = StructType(list(pieces.schema.toNullable())).add("bin_id", LongType())
    schema = schema.add("bin_offset", LongType())
    group = pmod(xxhash64(*_PIECE_COLUMNS), math.ceil(total_pieces / group_pieces))
    partitioned = pieces.withColumn("group", group).repartition(
        get_parallelism(docs.sparkSession), "group"
    )
    return partitioned.groupBy("group").applyInArrow(
        lambda table: _pack_group(table, capacity), schema
    )


def _replicate_rows(df: DataFrame, count: Column, index_col: str) -> DataFrame:
    """Repeat each row ``count`` times, indexed from 0. Large counts are spread across tasks."""
    chunk_starts = sequence(lit(0), count - 1, lit(_MAX_SEQUENCE_LENGTH))
    chunk_end = least(col(index_col) + _MAX_SEQUENCE_LENGTH, count) - 1
    chunks = df.withColumn(index_col, explode(chunk_starts))
    chunks = chunks.repartition(get_parallelism(df.sparkSession), *chunks.columns)
    return chunks.withColumn(index_col, explode(sequence(index_col, chunk_end)))


def _pack_group(pieces: pa.Table, capacity: int) -> pa.Table:
    pieces = pieces.sort_by(
        [("n_tokens", "descending"), *((name, "ascending") for name in _PIECE_COLUMNS)]
    )
    sizes = [size for size in pieces["n_tokens"].to_pylist() if size]
    assignments = list(
        pack_best_fit(
            zip(
                sizes,
                _encode_bitmasks(pieces["source"]),
                _encode_bitmasks(pieces["cluster"]),
            ),
            capacity,
        )
    )
    base_bin_id = pieces["group"][0].as_py() * _BINS_PER_GROUP
    null_padding = [None] * (len(pieces) - len(sizes))
    bin_ids = pa.array(
        [base_bin_id + bin_no for bin_no, _ in assignments] + null_padding, pa.int64()
    )
    offsets = pa.array([offset for _, offset in assignments] + null_padding, pa.int64())
    return (
        pieces.drop_columns("group")
        .append_column("bin_id", bin_ids)
        .append_column("bin_offset", offsets)
    )


def _encode_bitmasks(values: pa.ChunkedArray) -> Iterator[int]:
    """Encode each value as a one-hot bitmask, using 0 for null."""
    codes = pc.dictionary_encode(values.combine_chunks()).indices.to_pylist()
    return (0 if code is None else 1 << code for code in codes)

"""Exact substring deduplication across a corpus, using suffix sorting.

A suffix array of the whole corpus does not fit on one machine, so Spark partitions the corpus into
collections that can be sorted independently. A *window* is a substring of the minimum duplicate
length, and its *anchor* (minimizer) is the smallest hash among its shorter substrings. Identical
windows have the same anchor, which allows the following steps:

1. Consecutive windows with the same anchor form a *run*. A run whose anchor occurs only once in the
   corpus contains no duplicates and is filtered out without shuffling any text.
2. The remaining runs are extracted, grouped by anchor and deduplicated, keeping the earliest. This
   handles the interior of every long duplicate, and thus most removed bytes; suffix-sorting those
   runs too would multiply the cost. Skewed anchors, which have too many distinct runs, are split
   by re-anchoring on longer substrings, up to the full window.
3. The Burrows-Wheeler transform and longest common prefixes are computed for each collection (see
   ``bwt``). Adjacent suffixes with a common prefix of at least the window length are occurrences of
   the same window, and the earliest is emitted. All other windows in those runs are duplicates.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    flatten,
    inline,
    lit,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)

from crestcast.llm.bwt import LONGEST_PREFIX, build_transform
from crestcast.llm.frames import (
    document_key,
    apply_text_udf,
    staged,
    text_or_empty,
    unwrap_columns,
    rebatch_by_key,
    wrap_columns,
)
from crestcast.llm.texts import (
    Block,
    iter_blocks,
    chain_hashes,
    sliding_uint64,
    merge_spans,
    mix64,
    concat_ranges,
    run_starts,
)
from crestcast.operators.skew import SAMPLED_ROWS, crowded_keys
from crestcast.runtime import broadcast_if_small, get_checkpoint_root, get_parallelism

# Target runs per suffix sort. Also the limit per anchor, so a collection has under twice this many.
COLLECTION_RUNS = 16_384

# Anchor substring lengths as fractions of the window width, one per partitioning pass.
_ANCHOR_SHARES = (0.32, 0.8, 0.96, 1.0)

_FEWEST_CROWDED_RUNS = 256
_BLOCK_BYTES = 1 << 15
_POSITION_BITS = np.uint64((1 << 17) - 1)


def remove_repeated_substrings(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier.

    An earlier occurrence starts in an earlier document or at a lower offset in the same document.
    Matches never span documents, may self-overlap, and are evaluated against the original input.

    Adds ``removed_spans``, the maximal half-open ranges of removed UTF-8 bytes; ``n_removed``; and
    ``kept``, the remaining bytes, stored as binary because a removal may split a character. Null
    text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Duplicate rows do
    not match each other, and empty input returns no rows. Regardless of text length, anchors are
    computed in bounded blocks, while span removal processes the whole text at once.
    """
    if not 1 <= min_bytes <= LONGEST_PREFIX:
        raise ValueError(f"min_bytes must lie between 1 and {LONGEST_PREFIX}")
    initial_length, *split_lengths = _anchor_lengths(min_bytes)
    texts = docs.select(document_key(), text_or_empty().cast("binary").alias("bytes"))

    candidates = staged(_find_candidate_runs(texts, initial_length, min_bytes))
    runs = texts.join(candidates, "doc_key")
    runs = runs.select("doc_key", "bytes", lit(0).alias("offset"), inline("suspects"))
    runs = staged(_deduplicate_runs(runs, min_bytes))
    first_occurrences = staged(
        _first_occurrences(
            _split_skewed_anchors(runs, split_lengths, min_bytes), min_bytes
        )
    )

    bounds = candidates.select(
        "doc_key", concat("suspects.start", "suspects.end").alias("bounds")
    )
    bounds = bounds.unionByName(first_occurrences).groupBy(_doc_hash(), "doc_key")
    bounds = bounds.agg(flatten(collect_list("bounds")).alias("bounds"))
    rows = wrap_columns(docs, document_key()).select("*", _doc_hash())
    rows = rows.join(bounds, ["doc_hash", "doc_key"], "left")
    schema = "spans array<struct<start: long, end: long>>, n_removed long, kept binary"
    removal_col = apply_text_udf(
        partial(_remove_repeated_windows, width=min_bytes), schema, col("bounds")
    )
    return unwrap_columns(
        rows.withColumn("text", col("doc.text")).withColumn("cut", removal_col),
        removed_spans=col("cut.spans"),
        n_removed=col("cut.n_removed"),
        kept=col("cut.kept"),
    )


def _anchor_lengths(width: int) -> list[int]:
    return [max(round(width * fraction), 1) for fraction in _ANCHOR_SHARES]


def _find_candidate_runs(texts: DataFrame, anchor_length: int, width: int) -> DataFrame:
    """Return each document's runs whose anchor occurs more than once in the corpus.

    Anchors that are hot keys in a sample are known to repeat, so their runs are salted across
    partitions and need no global count.
    """

    def explode_runs(df: DataFrame) -> DataFrame:
        return df.select("doc_key", inline(_anchored_runs(anchor_length, width)))

    sample = explode_runs(texts.sample(SAMPLED_ROWS, seed=0))
    skewed_anchors = [
        key.anchor
        for key in crowded_keys(staged(sample.select("anchor")), ["anchor"], 1.0)
    ]
    is_skewed = col("anchor").isin(skewed_anchors)
    salt = xxhash64("doc_key", "start", spark_partition_id())
    runs = explode_runs(texts).withColumn("salt", when(is_skewed, salt))
    runs = runs.withColumn(
        "n_runs", count("*").over(Window.partitionBy("anchor", "salt"))
    )
    candidates = runs.filter(is_skewed | col("recurs") | (col("n_runs") > 1))
    candidate_set = collect_set(struct("anchor", "start", "end", "recurs")).alias(
        "suspects"
    )
    return (
        candidates.groupBy(_doc_hash(), "doc_key").agg(candidate_set).drop("doc_hash")
    )


def _doc_hash() -> Column:
    """Hash ``doc_key`` into a leading sort key. Spark sorts numbers much faster than structs."""
    return xxhash64("doc_key").alias("doc_hash")


def _anchored_runs(anchor_length: int, width: int) -> Column:
    """Return the runs in ``bytes`` as window start ranges, flagging anchors that recur in a run."""

    def find_runs(texts: pa.Array) -> pa.Array:
        text_idx, anchor, start, end, recurs = _find_runs_in_texts(
            texts.to_pylist(), anchor_length, width
        )
        runs = pa.StructArray.from_arrays(
            [anchor, start.astype(np.int32), end.astype(np.int32), recurs.astype(bool)],
            ["anchor", "start", "end", "recurs"],
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)), runs
        )

    schema = "array<struct<anchor: long, start: int, end: int, recurs: boolean>>"
    return arrow_udf(find_runs, schema).asNondeterministic()("bytes")


def _find_runs_in_texts(
    texts: Sequence[bytes], anchor_length: int, width: int
) -> np.ndarray:
    """Return a (5, n_runs) array of text index, anchor, start, end and recurrence flag.

    Start and end form a half-open range of window start offsets.
    """
    block_runs = (
        _find_runs_in_block(b, anchor_length, width)
        for b in iter_blocks(texts, width, _BLOCK_BYTES)
    )
    return np.concatenate([np.empty((5, 0), np.int64), *block_runs], axis=1)


def _rolling_reduce(
    values: np.ndarray, current_width: int, width: int, combine: Callable
) -> np.ndarray:
    """Widen a rolling aggregate from ``current_width`` to ``width`` positions by doubling."""
    while step := min(current_width, width - current_width):
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_runs_in_block(block: Block, anchor_length: int, width: int) -> np.ndarray:
    hashes_per_window = width - anchor_length + 1
    packed_width = min(anchor_length, 8)
    packed = sliding_uint64(block.data)[:-packed_width] << np.uint64(
        64 - 8 * packed_width
    )
    hashes = mix64(_rolling_reduce(packed, packed_width, anchor_length, chain_hashes))
    # Store the position in the low bits so each window's minimum hash also gives its offset.
    indexed_hashes = hashes & ~_POSITION_BITS | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _rolling_reduce(indexed_hashes, 1, hashes_per_window, np.minimum)

    starts = np.sort(
        np.concatenate([run_starts(minimizers), block.bounds[:-1]]), kind="stable"
    )
    segments = np.searchsorted(block.bounds, starts, "right") - 1
    ends = np.minimum(
        np.r_[starts[1:], len(minimizers)], block.bounds[segments + 1] - width + 1
    )
    starts, ends, segments = (
        values[starts < ends] for values in (starts, ends, segments)
    )
    anchors = hashes[minimizers[starts] & _POSITION_BITS].view(np.int64)
    offset_shift = (block.text_offset - block.bounds[:-1])[segments]
    starts, ends = starts + offset_shift, ends + offset_shift

    # Periodic text yields consecutive runs with the same anchor. Merge them up to a bounded length.
    merge_keys = np.stack([anchors, segments, starts // hashes_per_window])
    first = np.flatnonzero(
        np.r_[True, (merge_keys[:, 1:] != merge_keys[:, :-1]).any(axis=0)]
    )
    last = np.r_[first[1:], len(starts)] - 1
    text_idx = block.text_no[segments[first]]
    return np.stack([text_idx, anchors[first], starts[first], ends[last], last > first])


def _deduplicate_runs(runs: DataFrame, width: int) -> DataFrame:
    """Extract runs from ``bytes`` (starting at ``offset``) and keep the earliest copy of each."""
    length = col("end") - col("start") + width - 1
    run_bytes = substring("bytes", col("start") + 1, length).alias("bytes")
    location = struct("doc_key", (col("offset") + col("start")).alias("offset")).alias(
        "place"
    )
    dedup_keys = ["anchor", "recurs", "bytes"]
    grouped = runs.select("anchor", "recurs", run_bytes, location).groupBy(*dedup_keys)
    return grouped.agg(F.min("place").alias("place")).select(*dedup_keys, "place.*")


def _split_skewed_anchors(
    runs: DataFrame, anchor_lengths: Sequence[int], width: int
) -> DataFrame:
    """Re-anchor the runs of skewed anchors until no anchor overloads a collection or a task."""
    runs_per_task = runs.count() // get_parallelism(runs.sparkSession)
    max_runs = min(max(runs_per_task, _FEWEST_CROWDED_RUNS), COLLECTION_RUNS)
    balanced_runs = runs.limit(0)
    for anchor_length in anchor_lengths:
        anchor_counts = runs.groupBy("anchor").count()
        skewed_anchors = broadcast_if_small(
            anchor_counts.filter(col("count") > max_runs).select("anchor")
        )
        if skewed_anchors.isEmpty():
            break
        balanced_runs = balanced_runs.unionByName(
            runs.join(skewed_anchors, "anchor", "left_anti")
        )
        split_runs = runs.join(skewed_anchors, "anchor", "left_semi").select(
            "doc_key", "bytes", "offset", inline(_anchored_runs(anchor_length, width))
        )
        runs = staged(_deduplicate_runs(split_runs, width))
    return balanced_runs.unionByName(runs)


def _first_occurrences(runs: DataFrame, width: int) -> DataFrame:
    """Return the ``bounds`` of the start offset ranges where windows occur for the first time."""
    spill_dir = get_checkpoint_root(runs.sparkSession)

    def sort_collections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for collection in rebatch_by_key(batches, "anchor", COLLECTION_RUNS):
            yield from _resolve_first_occurrences(collection, width, spill_dir)

    partitioned = runs.repartition(
        get_parallelism(runs.sparkSession), "anchor"
    ).sortWithinPartitions("anchor")
    schema = runs.select("doc_key", array("offset").alias("bounds")).schema
    return partitioned.mapInArrow(sort_collections, schema.toNullable())


def _resolve_first_occurrences(
    runs: pa.RecordBatch, width: int, folder: str | None
) -> Iterator[pa.RecordBatch]:
    """Yield first occurrences, suffix-sorting only the spans that may contain duplicates.

    Windows outside those spans are all first occurrences. Runs often share an anchor without
    sharing a full window. A unique longer anchor detects this at 1/30 of the cost of sorting.
    """
    texts = runs["bytes"].to_pylist()
    offsets = runs["offset"].to_numpy()
    run_indices, anchors, starts, ends, recurs = _find_runs_in_texts(
        texts, _anchor_lengths(width)[1], width
    )
    _, anchor_indices, anchor_counts = np.unique(
        anchors, return_inverse=True, return_counts=True
    )
    is_candidate = (anchor_counts[anchor_indices] > 1) | (recurs > 0)
    n_windows = pc.binary_length(runs["bytes"]).to_numpy().astype(np.int64) - width + 1
    low = n_windows.copy()
    high = np.zeros_like(n_windows)
    np.minimum.at(low, run_indices[is_candidate], starts[is_candidate])
    np.maximum.at(high, run_indices[is_candidate], ends[is_candidate])

    for start, end in ((0, low), (np.maximum(low, high), n_windows)):
        yield _to_bounds_batch(runs["doc_key"], offsets + start, offsets + end).filter(
            start < end
        )
    if len(unresolved := np.flatnonzero(low < high)):
        candidate_spans = {
            "doc_key": runs["doc_key"].take(unresolved),
            "offset": (offsets + low)[unresolved],
            "bytes": [texts[i][low[i] : high[i] + width - 1] for i in unresolved],
        }
        yield _find_first_occurrences_in_collection(
            pa.record_batch(candidate_spans), width, folder
        )


def _find_first_occurrences_in_collection(
    runs: pa.RecordBatch, width: int, folder: str | None
) -> pa.RecordBatch:
    # Runs in a document never share a window start, so sorting the runs also sorts all starts.
    locations = pa.Table.from_struct_array(runs["doc_key"]).append_column(
        "offset", runs["offset"]
    )
    runs = runs.take(
        pc.sort_indices(
            locations, [(name, "ascending") for name in locations.column_names]
        )
    )
    lengths = pc.binary_length(runs["bytes"]).to_numpy()
    data = np.frombuffer(b"".join(runs["bytes"].to_numpy(False)), np.uint8)
    transform = build_transform(data, np.r_[0, np.cumsum(lengths)], folder)

    n_windows = lengths - width + 1
    window_id_by_row = np.cumsum(transform.prefixes < width, dtype=np.int32)
    window_ids = window_id_by_row[transform.suffix_rows(n_windows)]
    first_indices = np.full(window_id_by_row[-1] + 1, len(window_ids))
    np.minimum.at(first_indices, window_ids, np.arange(len(window_ids)))
    is_first = first_indices[window_ids] == np.arange(len(window_ids))

    run_indices = np.repeat(np.arange(len(runs)), n_windows)[is_first]
    starts = concat_ranges(runs["offset"].to_numpy(), n_windows)[is_first]
    range_first = np.union1d(
        run_starts(run_indices), run_starts(starts - np.arange(len(starts)))
    )
    range_last = np.r_[range_first[1:], len(starts)] - 1
    return _to_bounds_batch(
        runs["doc_key"].take(run_indices[range_first]),
        starts[range_first],
        starts[range_last] + 1,
    )


def _to_bounds_batch(
    doc_keys: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    pairs = np.column_stack([starts, ends]).astype(np.int32).ravel()
    bounds = pa.ListArray.from_arrays(np.arange(0, len(pairs) + 1, 2), pairs)
    return pa.record_batch({"doc_key": doc_keys, "bounds": bounds})


def _remove_repeated_windows(
    texts: list[bytes], bounds: list[list[int] | None], width: int
) -> Iterator[tuple]:
    """Remove windows that start in a candidate range but outside every first-occurrence range.

    First-occurrence ranges are nested within candidate ranges, so a window is a duplicate if an odd
    number of bounds lie at or before its start.
    """
    results = []
    for text, doc_bounds in zip(texts, bounds):
        sorted_bounds = sorted(doc_bounds or ())
        duplicate_ranges = zip(sorted_bounds[::2], sorted_bounds[1::2])
        spans = merge_spans(
            (low, high + width - 1) for low, high in duplicate_ranges if low < high
        )
        split_points = [0, *(bound for span in spans for bound in span), len(text)]
        deduplicated = b"".join(
            text[start:end] for start, end in zip(split_points[::2], split_points[1::2])
        )
        results.append((spans, len(text) - len(deduplicated), deduplicated))
    return zip(*results)

"""Detect benchmark contamination in a corpus with Wu-Manber multi-pattern search (1994).

Symbols are words, and patterns are sliding windows over the benchmark items. A cursor hashes the
block of words ending at its position, and a shift table gives the distance it can skip without
missing a match, so most words are never hashed. When the shift is zero, the hashes of the window's
first and last blocks select a bucket of candidate patterns, which are compared byte for byte.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, collect_set, lit, pmod, size, xxhash64

from crestcast.llm.frames import (
    cache_per_worker,
    apply_text_udf,
    staged,
    text_key,
    unwrap_columns,
    wrap_columns,
)
from crestcast.llm.texts import (
    Words,
    chain_hashes,
    find_words,
    hash_spans,
    merge_spans,
    concat_ranges,
    make_separator_table,
)
from crestcast.operators.skew import join_summary

# Words consist of ASCII alphanumerics and any non-ASCII characters. Only A-Z are lowercased.
_WORD_BYTES = make_separator_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
).lower()

# The scan is vectorized over many cursors, each covering a lane of this many words.
_LANE_WORDS = 64

_FOUND = (
    "n_words long, spans array<struct<start: long, end: long>>, item_ids array<string>"
)

# The IDs and texts of one block of benchmark items.
_Items = tuple[list[str | None], list[bytes]]


class _PatternTables:
    """Wu-Manber shift and hash tables for patterns of a single length."""

    def __init__(self, items: Words, window_starts: np.ndarray, length: int):
        self.items, self.length = items, length
        self.block = min(3, math.ceil(length / 2))
        n_slots = 1 << max(16, (8 * len(window_starts)).bit_length())
        self.shifts = np.full(n_slots, min(length - self.block + 1, 255), np.uint8)
        for shift in range(min(length - self.block, 255), -1, -1):
            hashes = self._block_hashes(items, window_starts + length - 1 - shift)
            self.shifts[self._slot_of(hashes)] = shift
        buckets = self._bucket_of(items, window_starts)
        bucket_order = np.argsort(buckets)
        self.buckets = buckets[bucket_order]
        self.first_words = window_starts[bucket_order]

    def _block_hashes(self, words: Words, last_words: np.ndarray) -> np.ndarray:
        word_indices = (last_words - np.arange(self.block)[:, None]).ravel()
        hashes = hash_spans(
            words.data, words.starts[word_indices], words.ends[word_indices]
        )
        return reduce(chain_hashes, hashes.reshape(self.block, -1))

    def _slot_of(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self.shifts) - 1)

    def _bucket_of(self, words: Words, window_starts: np.ndarray) -> np.ndarray:
        suffix_hash = self._block_hashes(words, window_starts + self.length - 1)
        prefix_hash = self._block_hashes(words, window_starts + self.block - 1)
        return suffix_hash << 32 | prefix_hash >> 32

    def _window(self, words: Words, window_start: int) -> tuple[bytes, ...]:
        end = words.ends[window_start + self.length - 1]
        return tuple(words.data[words.starts[window_start] : end].split())

    def _stops(self, words: Words) -> np.ndarray:
        """Return the starting word index of each candidate window, where the shift is zero."""
        cursors = np.arange(self.length - 1, len(words.starts), _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, len(words.starts))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._slot_of(self._block_hashes(words, cursors))]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidate_ends) - (self.length - 1)

    def occurrences(self, words: Words) -> Iterator[tuple[int, int, frozenset[int]]]:
        """Yield the text index, word offset within that text, and item indices of each match."""
        starts = self._stops(words)
        text_indices = np.searchsorted(words.first, starts, "right") - 1
        buckets = self._bucket_of(words, starts)
        low, high = (
            np.searchsorted(self.buckets, buckets, side) for side in ("left", "right")
        )
        is_candidate = (low < high) & (
            starts + self.length <= words.first[text_indices + 1]
        )
        match_cache = {}
        for i in np.flatnonzero(is_candidate):
            window = self._window(words, starts[i])
            if window not in match_cache:
                bucket = self.first_words[low[i] : high[i]]
                matches = [
                    start
                    for start in bucket
                    if self._window(self.items, start) == window
                ]
                match_cache[window] = frozenset(
                    np.searchsorted(self.items.first, matches, "right") - 1
                )
            if match_cache[window]:
                yield text_indices[i], int(
                    starts[i] - words.first[text_indices[i]]
                ), match_cache[window]


class _Searcher:
    """Matches texts against benchmark blocks. Short items use separate tables to keep shifts long."""

    def __init__(self, blocks: Iterable[_Items], window_words: int):
        self.tables = []
        for item_ids, texts in blocks:
            items = find_words(texts, _WORD_BYTES)
            n_words = np.diff(items.first)
            lengths = np.minimum(n_words, window_words)
            for length in np.unique(lengths[lengths > 0]).tolist():
                indices = np.flatnonzero(lengths == length)
                window_starts = concat_ranges(
                    items.first[indices], n_words[indices] - length + 1
                )
                self.tables.append(
                    (item_ids, _PatternTables(items, window_starts, length))
                )

    def search(
        self, texts: list[bytes], prior_results: list[list[dict] | None]
    ) -> tuple[Sequence, ...]:
        """Find benchmark matches in ``texts`` and merge them with results from previous passes."""
        words = find_words(texts, _WORD_BYTES)
        spans = [[] for _ in texts]
        matched_ids = [set() for _ in texts]
        for text_idx, pass_results in enumerate(prior_results):
            for result in pass_results or ():
                spans[text_idx] += [
                    (span["start"], span["end"]) for span in result["spans"]
                ]
                matched_ids[text_idx].update(result["item_ids"])
        for item_ids, table in self.tables:
            matches = set()
            for text_idx, start, item_indices in table.occurrences(words):
                spans[text_idx].append((start, start + table.length))
                matches.add((text_idx, item_indices))
            for text_idx, item_indices in matches:
                matched_ids[text_idx].update(item_ids[i] for i in item_indices)
        sorted_ids = [sorted(ids - {None}) for ids in matched_ids]
        return (
            np.diff(words.first),
            [merge_spans(text_spans) for text_spans in spans],
            sorted_ids,
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    block_bytes: int = 4 << 20,
    blocks_per_pass: int = 8,
) -> DataFrame:
    """Flag the word spans in each ``text`` that match a window of a ``benchmark`` item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A window is ``window_words``
    consecutive words of an item, or the entire item if it is shorter. Matching ignores ASCII case,
    whitespace and punctuation.

    Adds ``n_words``; ``hit_spans``, the merged, zero-based, half-open ranges of matched words;
    ``n_hit``; ``item_ids``, the sorted IDs of matched items as strings; and ``contaminated``.
    Null text is treated as empty in both inputs. Items with a null ID match but are omitted from
    ``item_ids``, and IDs are deduplicated. Duplicate documents get the same result. An empty
    benchmark matches nothing, and an empty corpus returns no rows. Each text is searched without
    splitting, using about eight times its size in memory.

    The benchmark's size is computed and it is split into blocks of about ``block_bytes``. A worker
    holds ``blocks_per_pass`` blocks, so larger benchmarks need extra corpus scans. These stage only
    matches, never text, and the corpus is shuffled only if the matches are too large to broadcast.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("binary"))
    items = items.filter(col("text").isNotNull()).distinct()
    n_bytes = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = max(math.ceil(n_bytes / block_bytes), 1)
    block_id = pmod(xxhash64("item_id", "text"), n_blocks)

    def run_search_pass(df: DataFrame, first_block: int) -> DataFrame:
        block_ids = range(first_block, min(first_block + blocks_per_pass, n_blocks))
        blocks = [
            tuple(items.filter(block_id == i).toArrow().to_pydict().values())
            for i in block_ids
        ]
        get_searcher = cache_per_worker(
            docs.sparkSession, partial(_Searcher, blocks, window_words)
        )
        result = apply_text_udf(
            lambda *columns: get_searcher().search(*columns), _FOUND, col("earlier")
        )
        return df.withColumn("found", result)

    df = wrap_columns(
        docs, "text", lit(None).cast(f"array<struct<{_FOUND}>>").alias("earlier")
    )
    match_dfs = [
        staged(
            run_search_pass(df, first_block)
            .filter(size("found.spans") > 0)
            .select(text_key(), "found")
        )
        for first_block in range(blocks_per_pass, n_blocks, blocks_per_pass)
    ]
    if match_dfs:
        matches_by_text = reduce(DataFrame.union, match_dfs).groupBy("text_key")
        prior_results = matches_by_text.agg(collect_set("found").alias("earlier"))
        df = join_summary(
            df.select("doc", "text", text_key()), prior_results, ["text_key"], "left"
        )
    df = run_search_pass(df, 0)

    spans = col("found.spans")
    return unwrap_columns(
        df,
        n_words=col("found.n_words"),
        hit_spans=spans,
        n_hit=aggregate(
            spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
        ),
        item_ids=col("found.item_ids"),
        contaminated=size(spans) > 0,
    )

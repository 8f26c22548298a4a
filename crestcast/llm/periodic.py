"""Detect and collapse periodic runs: spans of text in which a word sequence repeats consecutively.

In a run of period q, word i equals word i + q over a span of known minimum length. For each q it is
therefore enough to probe a grid with that stride, and the total number of probes per word is a
harmonic sum. Two longest common extension (LCE) queries on the text's grammar expand a probe to the
exact boundaries of its run.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from crestcast.llm.frames import apply_text_udf, expand_struct
from crestcast.llm.grammar import Grammar
from crestcast.llm.texts import (
    WHITE_SPACE,
    concat_ranges,
    run_starts,
    make_separator_table,
)

PROBES_AT_ONCE = 1 << 18

_ONLY_SPACES = make_separator_table(WHITE_SPACE)
_FOUND = (
    "n_words long, runs array<struct<start: long, length: long, period: long>>, "
    "n_dropped long, collapsed binary"
)


def collapse_periodic_runs(
    docs: DataFrame, min_repeats: int = 4, min_words: int = 6
) -> DataFrame:
    """Find all periodic runs in ``text`` and collapse each to its first period.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic span of at
    least ``min_words`` words and at least ``min_repeats`` times its smallest period. Runs may
    overlap; a word is dropped if it falls after the first period of any run that contains it.

    Adds ``n_words``; ``runs``, each with a zero-based ``start``, ``length`` and ``period``, sorted
    by start and period; ``n_dropped``; and ``collapsed``, the remaining words joined by single
    spaces. Null or empty text yields no words, no runs and an empty ``collapsed``. Duplicate rows
    get identical results, and empty input returns no rows.

    Requires no shuffle and has no limit on period length. Uses about 100 bytes of memory per word.
    """
    if min_repeats < 2:
        raise ValueError("a run repeats its period at least twice")
    collapse = partial(_collapse_runs, min_repeats=min_repeats, min_words=min_words)
    result = expand_struct(docs, apply_text_udf(collapse, _FOUND))
    return result.withColumn("collapsed", col("collapsed").cast("string"))


def _collapse_runs(texts: list[bytes], min_repeats: int, min_words: int) -> tuple:
    words, n_words = _split_words(texts)
    # Unique sentinels before and after each text stop LCE queries from crossing text boundaries.
    boundaries = np.r_[0, np.cumsum(n_words + 1)]
    is_word = np.ones(boundaries[-1] + 1, bool)
    is_word[boundaries] = False
    terminals = np.empty(len(is_word), np.int32)
    terminals[boundaries] = np.arange(len(boundaries))
    terminals[is_word] = words.dictionary_encode().indices.to_numpy() + len(boundaries)

    starts, ends, periods = find_runs(terminals, boundaries, min_repeats, min_words)
    run_offsets = np.searchsorted(starts, boundaries)
    local_starts = starts - np.repeat(boundaries[:-1] + 1, np.diff(run_offsets))
    fields = pa.record_batch(
        {"start": local_starts, "length": ends - starts, "period": periods}
    )
    runs = pa.ListArray.from_arrays(run_offsets, fields.to_struct_array())

    coverage_deltas = np.zeros(len(terminals), np.int32)
    np.add.at(coverage_deltas, starts + periods, 1)
    np.add.at(coverage_deltas, ends, -1)
    is_kept = is_word & (coverage_deltas.cumsum(dtype=np.int32) == 0)
    kept_offsets = is_kept.cumsum(dtype=np.int32)[boundaries]
    kept_words = pa.ListArray.from_arrays(kept_offsets, words.filter(is_kept[is_word]))
    return (
        n_words,
        runs,
        n_words - np.diff(kept_offsets),
        pc.binary_join(kept_words, b" "),
    )


def _split_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words and the word count of each text."""
    normalized = pa.array([text.translate(_ONLY_SPACES) for text in texts], pa.binary())
    parts = pc.split_pattern(normalized, " ")
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    n_words = np.add.reduceat(is_word, parts.offsets.to_numpy()[:-1], dtype=np.int64)
    return parts.values.filter(is_word), n_words


def find_runs(
    terminals: np.ndarray, boundaries: np.ndarray, min_repeats: int, min_words: int
) -> np.ndarray:
    """Return run starts, ends and periods between ``boundaries``, sorted by start and period."""
    grammar = Grammar(terminals)
    run_batches = [np.empty((3, 0), np.int64)]
    for probes, periods in _harmonic_grid(boundaries, min_repeats, min_words):
        is_match = terminals[probes] == terminals[probes + periods]
        probes = probes[is_match]
        periods = periods[is_match]
        starts = probes - grammar.common_before(probes, probes + periods)
        ends = probes + periods + grammar.common_after(probes, probes + periods)
        is_run = ends - starts >= np.maximum(min_repeats * periods, min_words)
        run_batches.append(
            _deduplicate_runs(np.stack([starts, ends, periods])[:, is_run])
        )
    runs = _deduplicate_runs(np.hstack(run_batches))
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _harmonic_grid(
    boundaries: np.ndarray, min_repeats: int, min_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of positions and periods that probe every run at its own period."""
    n_words = np.diff(boundaries) - 1
    n_periods = n_words // min_repeats
    periods = concat_ranges(np.ones_like(n_periods), n_periods)
    strides = np.maximum(min_repeats * periods, min_words) - periods
    origins = np.repeat(boundaries[:-1], n_periods)
    grid_offsets = np.r_[
        0, np.cumsum((np.repeat(n_words, n_periods) - periods) // strides)
    ]
    for batch_start in range(0, grid_offsets[-1], PROBES_AT_ONCE):
        batch_end = min(batch_start + PROBES_AT_ONCE, grid_offsets[-1])
        low, high = (
            np.searchsorted(grid_offsets, [batch_start, batch_end - 1], "right") - 1
        )
        sizes = np.diff(np.clip(grid_offsets[low : high + 2], batch_start, batch_end))
        grid_ids = np.repeat(np.arange(low, high + 1), sizes)
        steps = np.arange(batch_start + 1, batch_end + 1) - grid_offsets[grid_ids]
        yield origins[grid_ids] + steps * strides[grid_ids], periods[grid_ids]


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Deduplicate runs by start and end, keeping the smallest period.

    A run is detected by each of its probes, and also at multiples of its period.
    """
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, run_starts(runs[0] << 32 | runs[1])]

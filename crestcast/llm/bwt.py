"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array of many strings.

This follows Bauer, Cox, Rosone and Sciortino, "Lightweight LCP construction for next-generation
sequencing datasets" (2012). Each iteration extends every string's active suffix by one symbol to
the left. The partial result, one row per suffix in sorted order, is stored in a spill file. An
iteration merges its new rows into a second file and ranks the next suffixes in the same pass.

The strings are left-aligned, so shorter ones enter in later iterations and all finish in the same
one. No byte value has to be reserved as a sentinel. The spill files are deleted on completion.
"""

from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import numpy as np

from crestcast.llm.spill import open_spill_file
from crestcast.llm.texts import run_starts

# Longest common prefix (LCP) lengths are stored in one byte, so they are capped at this value.
LONGEST_PREFIX = 254

_PAGE_ROWS = 1 << 17

_TABLE_LEVELS = 9
_LEVEL_OF_WIDTH = np.array(
    [max(width.bit_length() - 1, 0) for width in range(1 << _TABLE_LEVELS)]
)

_Pages = Iterator[tuple[int, np.ndarray, np.ndarray]]


class BurrowsWheelerTransform(NamedTuple):
    """BWT and LCP arrays with one row per sorted suffix, starting with the empty suffixes."""

    symbols: np.ndarray  # byte preceding the suffix; undefined for full-string rows
    prefixes: np.ndarray  # LCP length with the previous row, capped at LONGEST_PREFIX
    whole_rows: np.ndarray  # row index of each string's full-length suffix

    def suffix_rows(self, counts: np.ndarray) -> np.ndarray:
        """Return the rows of each string's ``counts[i]`` longest suffixes, grouped by string."""
        symbols = self.symbols.astype(np.int16)
        symbols[self.whole_rows] = -1
        next_suffix_rows = np.argsort(symbols, kind="stable")
        result = np.empty(counts.sum(), np.int64)
        starts = np.cumsum(counts) - counts
        string_ids = np.arange(len(counts))
        rows = self.whole_rows
        for offset in range(counts.max()):
            is_active = counts[string_ids] > offset
            string_ids = string_ids[is_active]
            rows = rows[is_active]
            result[starts[string_ids] + offset] = rows
            rows = next_suffix_rows[rows]
        return result


class _RowFile:
    """A spill file of (symbol, LCP length) rows, written and read sequentially in pages."""

    def __init__(self, file: BinaryIO):
        self.file, self.page_rows = file, []

    def restart(self) -> None:
        self.file.seek(0)
        self.page_rows = []

    def append(self, symbols: np.ndarray, prefixes: np.ndarray) -> None:
        step = len(symbols) if len(symbols) <= 2 * _PAGE_ROWS else -(-len(symbols) // 2)
        for start in range(0, len(symbols), step):
            self.file.write(symbols[start : start + step])
            self.page_rows.append(self.file.write(prefixes[start : start + step]))

    def pages(self) -> _Pages:
        """Yield the first row index, the symbols and the LCP lengths of each page."""
        self.file.seek(0)
        first_row = 0
        for n_rows in self.page_rows:
            yield first_row, *np.frombuffer(
                self.file.read(2 * n_rows), np.uint8
            ).reshape(2, -1)
            first_row += n_rows


class _RowUpdates(NamedTuple):
    """The insert positions and LCP updates for one iteration."""

    new_rows: np.ndarray
    changed_rows: np.ndarray
    changed_prefixes: np.ndarray


def build_transform(
    data: np.ndarray, bounds: np.ndarray, folder: str | None
) -> BurrowsWheelerTransform:
    """Build the BWT of the strings ``data[bounds[i] : bounds[i + 1]]``. At least one is required.

    Uses two spill files in ``folder``, or in memory if it is None. Each takes two bytes per symbol.
    """
    lengths = np.diff(bounds)
    string_ids = active_rows = np.empty(0, np.int64)
    with open_spill_file(folder) as file_a, open_spill_file(folder) as file_b:
        source, target = _RowFile(file_a), _RowFile(file_b)
        pages = source.pages()
        for column in range(lengths.max(), -1, -1):
            new_ids = np.flatnonzero(lengths == column)
            n_strings = len(string_ids) + len(new_ids)
            updates = _extend_suffixes(pages, active_rows, n_strings)
            active_rows = np.r_[np.arange(len(string_ids), n_strings), updates.new_rows]
            row_order = np.argsort(active_rows)
            active_rows, string_ids = (
                active_rows[row_order],
                np.r_[new_ids, string_ids][row_order],
            )
            symbols = (
                data[bounds[string_ids] + column - 1]
                if column
                else np.zeros(n_strings, np.uint8)
            )
            pages = _merge_updates(
                source, target, updates._replace(new_rows=active_rows), symbols
            )
            source, target = target, source
        _, symbols, prefixes = zip(*pages)
    whole_rows = active_rows[np.argsort(string_ids)]
    return BurrowsWheelerTransform(
        np.concatenate(symbols), np.concatenate(prefixes), whole_rows
    )


def _extend_suffixes(
    pages: _Pages, active_rows: np.ndarray, n_strings: int
) -> _RowUpdates:
    """Extend the suffixes at the sorted ``active_rows`` by one symbol and rank the results.

    Rows with the same symbol keep their relative order when extended. The LCP of two consecutive
    extended suffixes is one more than the minimum LCP between their original rows.
    """
    symbol_counts = np.zeros(256, np.int64)
    running_min_lcp = np.full(256, -1, np.int16)
    new_symbols, new_ranks = np.empty((2, len(active_rows)), np.int64)
    lcp_updates = [np.empty((3, 0), np.int64)]
    for first_row, symbols, prefixes in pages:
        low, high = np.searchsorted(active_rows, [first_row, first_row + len(symbols)])
        active_offsets = active_rows[low:high] - first_row
        symbol_order = np.argsort(symbols, kind="stable")
        run_ends = np.searchsorted(
            symbols, np.arange(256, dtype=np.uint8), "right", symbol_order
        )
        run_begins = np.r_[0, run_ends[:-1]]
        present_symbols = np.flatnonzero(run_ends > run_begins)
        rank_base = symbol_counts - run_begins

        is_active = np.zeros(len(symbols), bool)
        is_active[active_offsets] = True
        positions = np.flatnonzero(is_active.take(symbol_order, mode="wrap"))
        new_symbols[low:high] = symbols[active_offsets]
        active_order = low + np.argsort(symbols[active_offsets], kind="stable")
        new_ranks[active_order] = positions + rank_base[new_symbols[active_order]]

        # A new suffix affects its own LCP and that of its successor, which may be on a later page.
        successors = positions[positions + 1 < len(symbols)] + 1
        affected = np.sort(
            np.concatenate([positions, successors, run_begins[present_symbols]]),
            kind="stable",
        )
        affected = affected[run_starts(affected)]
        rows = symbol_order[affected]
        prev_rows = symbol_order[affected - 1]
        run_heads = np.searchsorted(affected, run_begins[present_symbols])
        prev_rows[run_heads] = -1
        min_lcp = _range_minima(prefixes, prev_rows + 1, rows + 1).astype(np.int16)
        min_lcp[run_heads] = np.minimum(
            min_lcp[run_heads], running_min_lcp[present_symbols]
        )
        lcp_updates.append(
            np.stack([symbols[rows], affected + rank_base[symbols[rows]], min_lcp + 1])
        )

        last_rows = np.sort(symbol_order[run_ends[present_symbols] - 1])
        segment_minima = np.minimum.reduceat(
            np.append(prefixes, np.uint8(LONGEST_PREFIX)), last_rows + 1
        )
        np.minimum(running_min_lcp, prefixes.min(), out=running_min_lcp)
        running_min_lcp[symbols[last_rows[::-1]]] = np.minimum.accumulate(
            segment_minima[::-1]
        )
        symbol_counts += run_ends - run_begins

    bucket_starts = n_strings + np.cumsum(symbol_counts) - symbol_counts
    symbols, ranks, prefixes = np.concatenate(lcp_updates, axis=1)
    row_order = np.argsort(symbols.astype(np.uint8), kind="stable")
    return _RowUpdates(
        bucket_starts[new_symbols] + new_ranks,
        (bucket_starts[symbols] + ranks)[row_order],
        np.minimum(prefixes, LONGEST_PREFIX)[row_order],
    )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty range ``values[start:end]``.

    Uses a sparse table, covering each range with two overlapping power-of-two intervals. The few
    ranges too wide for the table fall back to a linear scan.
    """
    table = np.empty((_TABLE_LEVELS, len(values)), np.uint8)
    table[0] = values
    for level in range(1, min(_TABLE_LEVELS, len(values).bit_length())):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    levels = _LEVEL_OF_WIDTH.take(ends - starts, mode="clip")
    offsets = levels * len(values)
    minima = np.minimum(
        table.take(offsets + starts), table.take(offsets + ends - (1 << levels))
    )
    wide_ranges = np.flatnonzero(ends - starts >= len(_LEVEL_OF_WIDTH))
    if len(wide_ranges):
        # Sort by descending start so that reduceat does not scan the gaps between ranges.
        wide_ranges = wide_ranges[np.argsort(-starts[wide_ranges])]
        bounds = np.column_stack([starts[wide_ranges], ends[wide_ranges]]).ravel()
        minima[wide_ranges] = np.minimum.reduceat(
            table.ravel()[: len(values) + 1], bounds
        )[::2]
    return minima


def _merge_updates(
    source: _RowFile, target: _RowFile, updates: _RowUpdates, symbols: np.ndarray
) -> _Pages:
    """Copy ``source`` to ``target``, inserting ``symbols`` at the sorted new rows and updating LCPs.

    Yields each page as it is written.
    """
    target.restart()
    if not source.page_rows:
        target.append(symbols, np.zeros_like(symbols))
        yield 0, symbols, np.zeros_like(symbols)
    source_positions = updates.new_rows - np.arange(len(symbols))
    low = 0
    for first_row, old_symbols, old_prefixes in source.pages():
        high = np.searchsorted(source_positions, first_row + len(old_symbols), "right")
        page_start = first_row + low
        n_rows = len(old_symbols) + high - low
        insert_offsets = updates.new_rows[low:high] - page_start
        is_old = np.ones(n_rows, bool)
        is_old[insert_offsets] = False
        page_symbols, page_prefixes = np.zeros((2, n_rows), np.uint8)
        page_symbols[is_old], page_prefixes[is_old] = old_symbols, old_prefixes
        page_symbols[insert_offsets] = symbols[low:high]
        page_slice = slice(
            *np.searchsorted(updates.changed_rows, [page_start, page_start + n_rows])
        )
        page_prefixes[updates.changed_rows[page_slice] - page_start] = (
            updates.changed_prefixes[page_slice]
        )
        target.append(page_symbols, page_prefixes)
        yield page_start, page_symbols, page_prefixes
        low = high

"""NumPy utilities for chunking, tokenizing and hashing text within a task."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import xxhash

CHUNK_BYTES = 1 << 20

WHITE_SPACE = b" \t\n\v\f\r"

# Odd multipliers with well-distributed bits, from the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_MAX_SHORT_SPAN_BYTES = 48


def make_separator_table(separators: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps each byte in ``separators`` to a space."""
    return bytes.maketrans(separators, b" " * len(separators))


def lower_case(text: bytes) -> bytes:
    """Lowercase UTF-8 text using Unicode rules. Invalid bytes become the replacement character."""
    return (
        text.lower()
        if text.isascii()
        else text.decode(errors="replace").lower().encode()
    )


def chunk_bounds(
    sizes: np.ndarray, limit: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Return index ranges of chunks whose size, excluding the last item, is within ``limit``."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    return pairwise([*run_starts(chunk_ids).tolist(), len(sizes)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])`` into one array."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


class Block(NamedTuple):
    """Concatenated text segments. Segment ``i`` is ``data[bounds[i] : bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray
    text_no: np.ndarray
    text_offset: np.ndarray


def iter_blocks(
    texts: Sequence[bytes], width: int, size: int = CHUNK_BYTES
) -> Iterator[Block]:
    """Split texts into bounded blocks, with each ``width``-byte window in exactly one segment."""
    segments = [
        (text_idx, offset, min(size + width - 1, len(text) - offset))
        for text_idx, text in enumerate(texts)
        for offset in range(0, len(text) - width + 1, size)
    ]
    text_idx, text_offset, lengths = np.array(segments, np.int64).reshape(-1, 3).T
    for start, end in chunk_bounds(lengths, size):
        data = b"".join(
            texts[i][offset : offset + n] for i, offset, n in segments[start:end]
        )
        bounds = np.r_[0, np.cumsum(lengths[start:end])]
        yield Block(data, bounds, text_idx[start:end], text_offset[start:end])


class Words(NamedTuple):
    """Word offsets for a batch of texts. Text ``i`` contains words ``first[i] : first[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def find_words(texts: Sequence[bytes], table: bytes) -> Words:
    """Apply the translation ``table`` to the texts and tokenize them on spaces."""
    data = b" ".join([b"", *texts, b""]).translate(table)
    in_word = np.frombuffer(data, np.uint8) != ord(" ")
    starts, ends = (
        (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return Words(data, starts, ends, np.searchsorted(starts, text_starts))


def sliding_uint64(data: bytes, byte_order: str = "<") -> np.ndarray:
    """Read the eight bytes at each offset as a uint64, zero-padding past the end."""
    return np.ndarray(len(data) + 1, f"{byte_order}u8", data + bytes(8), strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix in which each output bit depends on every input bit."""
    mixed = values * _GOLDEN_RATIO_64
    mixed ^= mixed >> 32
    mixed *= _MIX_MULTIPLIER
    mixed ^= mixed >> 29
    return mixed


def chain_hashes(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Combine two hashes into an order-dependent hash."""
    chained = earlier * _MIX_MULTIPLIER
    chained ^= chained >> 31
    chained += later
    return chained


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over the full contents of each ``data[start:end]`` span."""
    packed = sliding_uint64(data)
    lengths = ends - starts
    hashes = mix64(packed[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_SHORT_SPAN_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        chunk = (
            packed[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining_bytes > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes + lengths.astype(np.uint64) * _GOLDEN_RATIO_64


def find_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``queries`` found in ``sorted_values`` and their indices there."""
    indices = np.searchsorted(sorted_values, queries)
    found = indices < len(sorted_values)
    found[found] = sorted_values[indices[found]] == queries[found]
    return found, indices[found]


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open ``spans`` and return them in sorted order."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged

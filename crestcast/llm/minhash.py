"""Word shingling, MinHash signatures and exact set intersections, computed within a single task."""

from collections.abc import Sequence

import numpy as np

from crestcast.llm.texts import (
    WHITE_SPACE,
    chain_hashes,
    chunk_bounds,
    find_words,
    hash_spans,
    lower_case,
    mix64,
    concat_ranges,
    run_starts,
    make_separator_table,
)

_ONLY_SPACES = make_separator_table(WHITE_SPACE)

# Arrays with this many elements fit in the CPU cache.
_CHUNK_SIZE = 1 << 16

# Shingles shared by more set pairs than this are counted by matrix multiplication.
_MAX_ENUMERATED_PAIRS = 256
_MATRIX_COLUMNS = 2048


def build_shingle_sets(texts: Sequence[bytes], shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    Texts are lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words``
    words produces one shingle of all its words, and a text with no words produces none.
    """
    words = find_words([lower_case(text) for text in texts], _ONLY_SPACES)
    n_words = np.diff(words.first)
    # Zero-pad each text so that a short text still forms a full shingle.
    text_starts = words.first[:-1] + shingle_words * np.arange(len(texts))
    hashes = np.zeros(len(words.starts) + shingle_words * len(texts), np.uint64)
    hashes[concat_ranges(text_starts, n_words)] = hash_spans(
        words.data, words.starts, words.ends
    )
    shingles = hashes
    for offset in range(1, shingle_words):
        shingles = chain_hashes(shingles[:-1], hashes[offset:])
    counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
    sorted_shingles = (
        np.sort(shingles[start : start + n]) for start, n in zip(text_starts, counts)
    )
    return [
        np.delete(values, np.flatnonzero(values[1:] == values[:-1]))
        for values in sorted_shingles
    ]


def compute_signatures(sets: Sequence[np.ndarray], n_hashes: int) -> np.ndarray:
    """Return each set's MinHash signature, with 16 bits for each of ``n_hashes`` permutations."""
    multipliers = (mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)) >> 32 | 1).astype(
        np.uint32
    )
    hashes = (mix64(np.concatenate(sets)) >> 32 | 1).astype(np.uint32)
    set_ids = np.repeat(
        np.arange(len(sets)), [len(shingle_set) for shingle_set in sets]
    )
    min_hashes = np.full((n_hashes, len(sets)), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(hashes), _CHUNK_SIZE):
        chunk, set_starts = hashes[start : start + _CHUNK_SIZE], run_starts(
            set_ids[start : start + _CHUNK_SIZE]
        )
        chunk_mins = [
            np.minimum.reduceat(chunk * multiplier, set_starts)
            for multiplier in multipliers
        ]
        chunk_set_ids = set_ids[start + set_starts]
        min_hashes[:, chunk_set_ids] = np.minimum(
            min_hashes[:, chunk_set_ids], chunk_mins
        )
    return (mix64(min_hashes.T.astype(np.uint64)) >> 48).astype("<u2", order="C")


def jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Return the exact Jaccard similarity of two sets. At least one must be non-empty."""
    n_shared = len(np.intersect1d(left, right, assume_unique=True))
    return n_shared / (len(left) + len(right) - n_shared)


def count_intersections(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the exact intersection size for every pair of a left set and a right set."""
    if len(left) * len(right) <= 4:
        sizes = [
            [len(np.intersect1d(left_set, right_set, True)) for right_set in right]
            for left_set in left
        ]
        return np.array(sizes)
    left_shingles, left_set_ids, left_offsets = _build_inverted_index(left)
    right_shingles, right_set_ids, right_offsets = _build_inverted_index(right)
    _, left_idx, right_idx = np.intersect1d(
        left_shingles, right_shingles, assume_unique=True, return_indices=True
    )
    left_starts = left_offsets[left_idx]
    n_left = np.diff(left_offsets)[left_idx]
    right_starts = right_offsets[right_idx]
    n_right = np.diff(right_offsets)[right_idx]
    n_pairs = n_left * n_right
    n_shared = np.zeros((len(left), len(right)), np.int64)

    rare_idx = np.flatnonzero(n_pairs <= _MAX_ENUMERATED_PAIRS)
    for start, end in chunk_bounds(n_pairs[rare_idx]):
        chunk = rare_idx[start:end]
        shingle_idx = np.repeat(chunk, n_left[chunk])
        rows = np.repeat(
            left_set_ids[concat_ranges(left_starts[chunk], n_left[chunk])],
            n_right[shingle_idx],
        )
        columns = right_set_ids[
            concat_ranges(right_starts[shingle_idx], n_right[shingle_idx])
        ]
        n_shared += np.bincount(
            rows * len(right) + columns, None, n_shared.size
        ).reshape(n_shared.shape)

    frequent_idx = np.flatnonzero(n_pairs > _MAX_ENUMERATED_PAIRS)
    for start in range(0, len(frequent_idx), _MATRIX_COLUMNS):
        chunk = frequent_idx[start : start + _MATRIX_COLUMNS]
        left_matrix = _build_incidence_matrix(
            left_set_ids, left_starts[chunk], n_left[chunk], len(left)
        )
        right_matrix = _build_incidence_matrix(
            right_set_ids, right_starts[chunk], n_right[chunk], len(right)
        )
        n_shared += (left_matrix.T @ right_matrix).astype(np.int64)
    return n_shared


def _build_inverted_index(
    sets: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingles, their concatenated posting lists, and the list offsets."""
    shingles = np.concatenate(sets)
    sort_idx = np.argsort(shingles)
    set_ids = np.repeat(
        np.arange(len(sets)), [len(shingle_set) for shingle_set in sets]
    )[sort_idx]
    starts = run_starts(shingles[sort_idx])
    return shingles[sort_idx[starts]], set_ids, np.append(starts, len(shingles))


def _build_incidence_matrix(
    set_ids: np.ndarray, starts: np.ndarray, counts: np.ndarray, n_sets: int
) -> np.ndarray:
    matrix = np.zeros((len(starts), n_sets), np.float32)
    matrix[
        np.repeat(np.arange(len(starts)), counts),
        set_ids[concat_ranges(starts, counts)],
    ] = 1
    return matrix

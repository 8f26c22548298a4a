"""Run-length grammar built by recompression, with longest common extension (LCE) queries.

Recompression (Jeż, 2015) compresses a sequence in rounds. *Block* compression replaces each maximal
run of one symbol with a nonterminal. *Pair* compression partitions the symbols into left and right
sets and replaces each left-right pair with a nonterminal. Both depend only on symbols, never on
positions, so equal substrings are parsed identically except for a few boundary symbols per round.
An LCE query therefore takes a logarithmic number of jumps over matching symbols (I, 2017). Symbol
IDs are assigned by sorting rather than hashing, so results are exact.
"""

from itertools import count
from typing import NamedTuple

import numpy as np

from crestcast.llm.texts import mix64, concat_ranges, run_starts


class _DirectionalIndex(NamedTuple):
    """Lookup tables for traversing the grammar in one direction.

    For each boundary between two terminals, ``symbol`` is the longest adjacent symbol of the parse
    in that direction and ``copies`` is its number of consecutive occurrences. ``child`` maps each
    rule to the child that is visited first.
    """

    symbol: np.ndarray
    copies: np.ndarray
    child: np.ndarray
    sign: int


class Grammar:
    """A run-length grammar that derives ``terminals``.

    Terminals are non-negative integers, and the first and last must be unique. A rule is either a
    pair of symbols with a ``power`` of 1, or a single symbol repeated ``power`` times.
    """

    def __init__(self, terminals: np.ndarray):
        n_terminals = len(terminals)
        self.n_symbols = int(terminals.max()) + 1
        max_symbols = self.n_symbols + n_terminals
        self.length, self.power = np.ones((2, max_symbols), np.int32)
        self.left, self.right = np.zeros((2, max_symbols), np.int32)
        self._forward = _DirectionalIndex(
            *np.ones((2, n_terminals + 1), np.int32), self.left, 1
        )
        self._backward = _DirectionalIndex(
            *np.ones((2, n_terminals + 1), np.int32), self.right, -1
        )

        symbols = terminals.astype(np.int32)
        starts = np.arange(n_terminals, dtype=np.int32)
        for round_no in count(1):
            symbols, starts = self._compress_blocks(symbols, starts)
            if len(symbols) == 1:
                break
            symbols, starts = self._compress_pairs(symbols, starts, round_no)
        self.root = int(symbols[0])

    def common_after(
        self, positions_a: np.ndarray, positions_b: np.ndarray
    ) -> np.ndarray:
        """Return the common prefix length starting at each pair of distinct positions."""
        return self._extensions(self._forward, positions_a, positions_b)

    def common_before(
        self, positions_a: np.ndarray, positions_b: np.ndarray
    ) -> np.ndarray:
        """Return the common suffix length just before each pair of distinct positions above 0."""
        return self._extensions(self._backward, positions_a, positions_b)

    def _compress_blocks(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        repeats = np.flatnonzero(symbols[1:] == symbols[:-1]) + 1
        if not len(repeats):
            return symbols, starts
        run_offsets = run_starts(repeats - np.arange(len(repeats)))
        n_repeats = np.diff(np.r_[run_offsets, len(repeats)])
        block_starts = repeats[run_offsets] - 1
        n_before = concat_ranges(np.ones_like(n_repeats), n_repeats)
        self._backward.copies[starts[repeats]] = n_before
        self._forward.copies[starts[repeats]] = (
            np.repeat(n_repeats + 1, n_repeats) - n_before
        )
        self._close_boundaries(symbols, starts, repeats)

        symbols[block_starts], rules, bases, powers = self._name(
            symbols[block_starts], n_repeats + 1
        )
        self.left[rules], self.right[rules], self.power[rules] = bases, bases, powers
        self.length[rules] = self.length[bases] * powers
        return _drop_positions(repeats, symbols, starts)

    def _compress_pairs(
        self, symbols: np.ndarray, starts: np.ndarray, round_no: int
    ) -> tuple[np.ndarray, ...]:
        is_right = (
            mix64(symbols.astype(np.uint64) + np.uint64(round_no << 32)).view(np.int64)
            < 0
        )
        pair_starts = np.flatnonzero(is_right[1:] > is_right[:-1])
        self._close_boundaries(symbols, starts, pair_starts + 1)

        symbols[pair_starts], rules, lefts, rights = self._name(
            symbols[pair_starts], symbols[pair_starts + 1]
        )
        self.left[rules], self.right[rules] = lefts, rights
        self.length[rules] = self.length[lefts] + self.length[rights]
        return _drop_positions(pair_starts + 1, symbols, starts)

    def _close_boundaries(
        self, symbols: np.ndarray, starts: np.ndarray, indices: np.ndarray
    ) -> None:
        """Record the symbols on both sides of the boundary before each of ``indices``.

        These boundaries are being merged into rules, so their adjacent symbols are final.
        """
        boundaries = starts[indices]
        self._forward.symbol[boundaries] = symbols[indices]
        self._backward.symbol[boundaries] = symbols[indices - 1]

    def _name(self, first_values: np.ndarray, second_values: np.ndarray) -> tuple:
        """Assign a new symbol ID to each distinct pair of values.

        Returns the ID of each input pair, the slice of new IDs, and both values for each new ID.
        """
        pairs, inverse = np.unique(
            first_values.astype(np.int64) << 32 | second_values, return_inverse=True
        )
        rules = slice(self.n_symbols, self.n_symbols + len(pairs))
        self.n_symbols = rules.stop
        return rules.start + inverse, rules, pairs >> 32, pairs & 0xFFFFFFFF

    def _extensions(
        self, index: _DirectionalIndex, positions_a: np.ndarray, positions_b: np.ndarray
    ) -> np.ndarray:
        """Run vectorized LCE queries: skip matching symbols, otherwise expand the longer one."""
        origins = np.stack([positions_a, positions_b])
        lce = np.zeros(len(positions_a), np.int64)
        pending = np.arange(len(positions_a))
        symbols = index.symbol[origins]
        copies = index.copies[origins]
        while len(pending):
            lengths = self.length[symbols]
            is_match = symbols[0] == symbols[1]
            should_expand = ~is_match & (lengths > 1) & (lengths >= lengths[::-1])
            parents = symbols[should_expand]
            symbols[should_expand], copies[should_expand] = (
                index.child[parents],
                self.power[parents],
            )

            matched = pending[is_match]
            lce[matched] += lengths[0, is_match] * copies[:, is_match].min(axis=0)
            next_positions = origins[:, matched] + index.sign * lce[matched]
            symbols[:, is_match] = index.symbol[next_positions]
            copies[:, is_match] = index.copies[next_positions]

            is_active = is_match | should_expand[0] | should_expand[1]
            pending = pending[is_active]
            symbols = symbols[:, is_active]
            copies = copies[:, is_active]
        return lce


def _drop_positions(
    positions: np.ndarray, *arrays: np.ndarray
) -> tuple[np.ndarray, ...]:
    keep_mask = np.ones(len(arrays[0]), bool)
    keep_mask[positions] = False
    keep_indices = np.flatnonzero(keep_mask)
    return tuple(array[keep_indices] for array in arrays)

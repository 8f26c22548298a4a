"""Find the minimum-cost edits that make conversation roles alternate, using dynamic programming.

A valid conversation is either empty or an optional system row followed by user/assistant pairs. A
four-state machine tracks progress through that pattern. As in the Viterbi algorithm, the forward
pass keeps only the best path to each state, packing each row's backpointers into a single byte.
Backtracking through those bytes recovers the optimal path.
"""

from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

from crestcast.llm.spill import PageStack

DELETE, INSERT, KEEP, REROLE = "DIKR"
EDIT_COSTS = {KEEP: 0, REROLE: 3, INSERT: 3, DELETE: 4}
TRUNCATION_COST = 3

BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
PAGE_ROWS = 1 << 20

# Indexed by state: the expected role, the next state, and the rows missing if the input ends here.
EXPECTED_ROLE = ("user", "user", "assistant", "user")
STATE_AFTER_EXPECTED_ROLE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
N_MISSING = (0, 2, 1, 0)

# Pruning bound: any state can follow another state's remaining path for at most this extra cost.
_MAX_COST_GAP = 2 * EDIT_COSTS[INSERT] + EDIT_COSTS[DELETE]

# The row attributes used by the search: the first letter of the role, and the fault or None.
RowKind = tuple[str, str | None]

# Unpruned states with their costs relative to the minimum, ordered by edit sequence.
_Frontier = tuple[tuple[int, int], ...]


class Move(NamedTuple):
    """Edits for one row: any preceding insertions, followed by the edit to the row itself."""

    cost: int
    edits: str


def get_edit_cost(edit: str, fault: str | None) -> int:
    """Return the cost of an edit, including the penalty for retaining a truncated row."""
    return EDIT_COSTS[edit] + TRUNCATION_COST * (fault == TRUNCATED and edit != DELETE)


class EditSearch:
    """Minimum-cost edit search. Steps are memoised because there are few distinct frontiers."""

    def __init__(self, scratch_dir: str, page_rows: int = PAGE_ROWS):
        self._scratch = scratch_dir
        self._page_rows = page_rows
        self._moves, self._steps = {}, {}

    def moves(self, state: int, kind: RowKind) -> dict[int, Move]:
        """Return the best move from ``state`` to each state reachable with this kind of row."""
        if (state, kind) not in self._moves:
            moves_by_cost_desc = sorted(_possible_moves(state, kind), reverse=True)
            self._moves[state, kind] = {
                next_state: move for move, next_state in moves_by_cost_desc
            }
        return self._moves[state, kind]

    def trace(self, kinds: Iterable[RowKind], best_path: PageStack) -> None:
        """Push the optimal state after each row onto ``best_path``, with the first rows on top.

        Cost ties are broken by the lexicographic order of the edit sequences.
        """
        frontier, kinds = ((START, 0),), iter(kinds)
        with PageStack(self._scratch) as backpointers:
            while True:
                page = bytearray()
                for kind in islice(kinds, self._page_rows):
                    frontier, predecessors = self._step(frontier, kind)
                    page.append(predecessors)
                if not page:
                    break
                backpointers.push(page)

            state, _ = min(
                frontier,
                key=lambda entry: entry[1] + N_MISSING[entry[0]] * EDIT_COSTS[INSERT],
            )
            for page in backpointers.drain():
                states = bytearray()
                for predecessors in reversed(page):
                    states.append(state)
                    state = predecessors >> 2 * state & 3
                best_path.push(states[::-1])

    def _step(self, frontier: _Frontier, kind: RowKind) -> tuple[_Frontier, int]:
        """Return the frontier after one more row and its backpointers, packed two bits per state.

        No move's edits are a prefix of another's, so paths sort by prior rank, then by this move.
        """
        if cached := self._steps.get((frontier, kind)):
            return cached
        paths = [
            (cost + move.cost, rank, move.edits, prev_state, next_state)
            for rank, (prev_state, cost) in enumerate(frontier)
            for next_state, move in self.moves(prev_state, kind).items()
        ]
        best_paths = {path[-1]: path for path in sorted(paths, reverse=True)}.values()
        min_cost = min(best_paths)[0]
        next_frontier = []
        predecessors = 0
        for cost, _, _, prev_state, next_state in sorted(
            best_paths, key=lambda path: path[1:3]
        ):
            if cost - min_cost <= _MAX_COST_GAP:
                next_frontier.append((next_state, cost - min_cost))
                predecessors |= prev_state << 2 * next_state
        self._steps[frontier, kind] = step = tuple(next_frontier), predecessors
        return step


def _possible_moves(state: int, kind: RowKind) -> Iterator[tuple[Move, int]]:
    """Yield (move, next state) pairs with up to two insertions; a third only revisits a state."""
    role_initial, fault = kind
    for n_inserted in range(3):
        transitions = {DELETE: state}
        if fault not in (BLANK, DUPLICATE):
            transitions[REROLE] = STATE_AFTER_EXPECTED_ROLE[state]
            if role_initial == EXPECTED_ROLE[state][0]:
                transitions[KEEP] = STATE_AFTER_EXPECTED_ROLE[state]
            elif role_initial == "s" and state == START:
                transitions[KEEP] = AFTER_SYSTEM
        for edit, next_state in transitions.items():
            cost = n_inserted * EDIT_COSTS[INSERT] + get_edit_cost(edit, fault)
            yield Move(cost, INSERT * n_inserted + edit), next_state
        state = STATE_AFTER_EXPECTED_ROLE[state]

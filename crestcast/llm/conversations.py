"""Repair conversation structure by streaming each conversation in turn order.

A single shuffle partitions by conversation, and a secondary sort arranges its rows in two passes.
The first pass omits the text and feeds the ``turn_taking`` search, whose state persists across
Arrow batches. The second pass includes the text and emits each row with its edit immediately. Text
is therefore buffered in Spark's sorter, which can spill, and Python never holds a full conversation.
"""

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    right,
    row_number,
    rtrim,
    when,
)
from pyspark.sql.types import StructType

from crestcast.llm import turn_taking as rules
from crestcast.llm.frames import text_or_empty
from crestcast.llm.spill import PageStack
from crestcast.llm.texts import CHUNK_BYTES, WHITE_SPACE
from crestcast.operators.relations import explode_literals
from crestcast.runtime import get_checkpoint_root

# IDs and turns are passed as strings because pandas casts nullable integers to lossy floats.
_EDIT_SCHEMA = (
    "conv_id string, position long, edit string, cost long, fault string, turn string, "
    "given_role string, role string, text string"
)
_COUNT_COLUMNS = ("gaps", *rules.FAULTS, "illegal", "cost")
_AUDIT_SCHEMA = f"conv_id string, {' long, '.join(_COUNT_COLUMNS)} long, repaired_sha256 string, audit string"

_VALID_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}
_ROW_BYTES = 100
_MAX_LONG = 2**63 - 1


class _Edit(NamedTuple):
    edit: str
    cost: int
    fault: str | None
    turn: str | None
    given_role: str | None
    role: str | None
    text: str


_Reporter = Callable[[Iterable[_Edit]], Iterator[tuple]]


def repair_conversations(
    turns: DataFrame, page_rows: int = rules.PAGE_ROWS
) -> DataFrame:
    """Find minimum-cost edits so each conversation's roles match ``(system? (user assistant)+)?``.

    ``turns`` must have ``conv_id``, an integer ``turn``, ``role`` and ``text``; other columns are
    ignored. Roles are matched by first letter. Returns one row per edit: its zero-based
    ``position``, the ``edit`` code (first letter of Keep, Rerole, Delete or Insert), its ``cost``,
    the input row's ``fault``, ``turn`` and ``given_role``, and the repaired ``role`` and ``text``.
    Deleted rows have a null ``role``. Inserted rows have empty text and a null ``turn``.

    ``fault`` is the first match of: 'blank' (empty or whitespace only), 'duplicate' (same role and
    text as an earlier row) and 'truncated' (does not end in one of ``.!?``). Blank and duplicate
    rows are always deleted. Cost ties go to the lexicographically smallest edit sequence.

    Null turns sort first, and rows with the same turn are ordered by role and text. Null text is
    blank, a null role is invalid, and rows with a null ID form one conversation. Repeated rows
    count as duplicates. Empty input returns no rows.

    Memory use is independent of conversation length: beyond ``page_rows`` rows, backpointers (one
    byte per row) spill to ``spark.checkpoint.dir``. Text is never split or truncated.
    """
    edits = _run_repair(turns, _enumerate_edits, _EDIT_SCHEMA, page_rows)
    return _cast_to_input_types(turns, edits, "conv_id", "turn")


def get_repaired_turns(edits: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``position``, ``role`` and ``text`` for all non-deleted turns."""
    return edits.where(col("edit") != rules.DELETE).select(
        "conv_id", "position", "role", "text"
    )


def audit_conversations(
    turns: DataFrame,
    expected: DataFrame | None = None,
    page_rows: int = rules.PAGE_ROWS,
) -> DataFrame:
    """Summarize the edits from ``repair_conversations`` in one row per ``conv_id``.

    Returns ``gaps``, the number of missing turns between the first and last; the ``blank``,
    ``duplicate`` and ``truncated`` row counts; ``illegal``, the number of invalid role transitions;
    the total ``cost``; ``audit``, the concatenated edit codes; and ``repaired_sha256``, the digest
    of the repaired ``role:text`` lines. A ``conv_id`` in ``expected`` that has no turns gets zero
    counts, an empty ``audit`` and the digest of the empty string.

    Edits are aggregated on the worker as they are generated, so no text is sent back to the JVM.
    """
    audits = _cast_to_input_types(
        turns, _run_repair(turns, _summarize_edits, _AUDIT_SCHEMA, page_rows), "conv_id"
    )
    if expected is not None:
        expected_ids = expected.select(col("conv_id").alias("expected_id")).distinct()
        audits = audits.join(
            expected_ids, col("conv_id").eqNullSafe(col("expected_id")), "full"
        )
        defaults = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
        audits = audits.fillna(dict.fromkeys(_COUNT_COLUMNS, 0) | defaults)
        audits = audits.withColumn("conv_id", coalesce("conv_id", "expected_id"))
    return audits.select("conv_id", *_COUNT_COLUMNS, "audit", "repaired_sha256")


def _build_two_pass_rows(turns: DataFrame) -> DataFrame:
    """Flag faults and emit each conversation twice: first without text, then with it."""
    role = col("role").cast("string")
    text = text_or_empty().alias("text")
    df = turns.select("conv_id", "turn", role, text).repartition("conv_id")
    # The data is already partitioned by conv_id, so detecting duplicates needs no extra shuffle.
    duplicate_window = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    last_char = right(rtrim("text", lit(WHITE_SPACE.decode())), lit(1))
    fault = (
        when(last_char == "", rules.BLANK)
        .when(col("copy_no") > 1, rules.DUPLICATE)
        .when(~last_char.isin(*".!?"), rules.TRUNCATED)
    )
    df = df.withColumn("copy_no", row_number().over(duplicate_window)).withColumn(
        "fault", fault
    )
    two_pass_df = df.withColumn("pass_no", explode_literals([1, 2]))
    sorted_df = two_pass_df.sortWithinPartitions(
        "conv_id", "pass_no", "turn", "role", "text", "copy_no"
    )
    return sorted_df.select(
        col("conv_id").cast("string"),
        "pass_no",
        col("turn").cast("string"),
        "role",
        regexp_extract(coalesce("role", lit("")), "^[sua]", 0).alias("initial"),
        "fault",
        when(col("pass_no") == 2, col("text")).alias("text"),
    )


def _run_repair(
    turns: DataFrame, reporter: _Reporter, schema: str, page_rows: int
) -> DataFrame:
    """Apply ``reporter`` to each conversation's edits, prepending the ID to match ``schema``."""
    spill_dir = get_checkpoint_root(turns.sparkSession)
    columns = StructType.fromDDL(schema).names

    def repair_partition(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        search = rules.EditSearch(spill_dir, page_rows)
        for conv_id, rows in _iter_conversations(batches):
            passes = (
                pass_rows for _, pass_rows in groupby(rows, attrgetter("pass_no"))
            )
            with PageStack(spill_dir) as state_path:
                search.trace(
                    ((row.initial, row.fault) for row in next(passes)), state_path
                )
                states = (state for page in state_path.drain() for state in page)
                for fields in reporter(_generate_edits(states, next(passes), search)):
                    yield conv_id, *fields

    sorted_df = _build_two_pass_rows(turns)
    return sorted_df.mapInPandas(
        lambda batches: _batch_rows(repair_partition(batches), columns), schema
    )


def _generate_edits(
    states: Iterable[int], rows: Iterable, search: rules.EditSearch
) -> Iterator[_Edit]:
    state = rules.START
    for next_state, row in zip(states, rows, strict=True):
        *insertions, edit = search.moves(state, (row.initial, row.fault))[
            next_state
        ].edits
        for _ in insertions:
            yield _make_insert_edit(state)
            state = rules.STATE_AFTER_EXPECTED_ROLE[state]
        role = {rules.KEEP: row.role, rules.REROLE: rules.EXPECTED_ROLE[state]}.get(
            edit
        )
        cost = rules.get_edit_cost(edit, row.fault)
        yield _Edit(edit, cost, row.fault, row.turn, row.role, role, row.text)
        state = next_state
    for _ in range(rules.N_MISSING[state]):
        yield _make_insert_edit(state)
        state = rules.STATE_AFTER_EXPECTED_ROLE[state]


def _make_insert_edit(state: int) -> _Edit:
    cost = rules.EDIT_COSTS[rules.INSERT]
    return _Edit(rules.INSERT, cost, None, None, None, rules.EXPECTED_ROLE[state], "")


def _enumerate_edits(edits: Iterable[_Edit]) -> Iterator[tuple]:
    return ((position, *edit) for position, edit in enumerate(edits))


def _summarize_edits(edits: Iterable[_Edit]) -> Iterator[tuple]:
    counts = Counter()
    edit_codes = bytearray()
    digest = hashlib.sha256()
    prev_turn = None
    prev_initial = None
    separator = ""
    for row in edits:
        edit_codes += row.edit.encode()
        counts["cost"] += row.cost
        if row.edit != rules.DELETE:
            digest.update(f"{separator}{row.role}:{row.text}".encode())
            separator = "\n"
        if row.edit != rules.INSERT:
            initial = (row.given_role or "")[:1]
            is_valid = (
                prev_initial is None
                or (prev_initial, initial) in _VALID_ROLE_TRANSITIONS
            )
            counts["illegal"] += not is_valid
            counts[row.fault] += 1
            prev_initial = initial
        if row.turn is not None:
            if prev_turn is not None:
                counts["gaps"] += max(int(row.turn) - prev_turn - 1, 0)
            prev_turn = int(row.turn)
    totals = (min(counts[name], _MAX_LONG) for name in _COUNT_COLUMNS)
    yield *totals, digest.hexdigest(), edit_codes.decode()


def _iter_conversations(
    batches: Iterator[pd.DataFrame],
) -> Iterator[tuple[str | None, Iterator]]:
    """Lazily group consecutive rows by ``conv_id`` across batch boundaries."""
    rows = (row for batch in batches for row in batch.itertuples(index=False))
    return groupby(rows, attrgetter("conv_id"))


def _batch_rows(
    rows: Iterable[tuple], columns: Sequence[str]
) -> Iterator[pd.DataFrame]:
    """Batch rows into size-bounded DataFrames, assuming only the last field holds long text."""
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += _ROW_BYTES + len(row[-1])
        if buffer_size >= CHUNK_BYTES:
            yield pd.DataFrame(buffer, columns=columns)
            buffer, buffer_size = [], 0
    if buffer:
        yield pd.DataFrame(buffer, columns=columns)


def _cast_to_input_types(turns: DataFrame, df: DataFrame, *columns: str) -> DataFrame:
    dtypes = (field.dataType for field in turns.select(*columns).schema)
    return df.withColumns(
        {name: col(name).cast(dtype) for name, dtype in zip(columns, dtypes)}
    )

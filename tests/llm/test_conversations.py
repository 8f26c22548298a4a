"""Tests for conversation repair against a brute-force edit search. All chat turns are synthetic."""

import random
import re
from itertools import product

import pytest
from pyspark.sql.functions import col, format_string, lit, when

from crestcast.llm.conversations import (
    audit_conversations,
    repair_conversations,
    get_repaired_turns,
)
from crestcast.llm.spill import PageStack
from crestcast.llm.turn_taking import EditSearch
from tests.llm import brute_force
from tests.llm.support import (
    sort_rows,
    collect_sorted,
    sha256,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["system", "user", "assistant", "tool"]


def table(spark, conversations):
    rows = [
        (conv_id, *row) for conv_id, turns in conversations.items() for row in turns
    ]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def expected_audits(conversations):
    return sort_rows(
        (conv_id, *brute_force.conversation_audit(turns))
        for conv_id, turns in conversations.items()
    )


def test_audit_matches_brute_force_for_all_short_conversations(spark):
    turn_templates = [
        *product(ROLES, ["text {}."]),
        ("user", "text {}"),
        ("assistant", " "),
    ]
    sequences = (
        sequence
        for length in range(1, 6)
        for sequence in product(turn_templates, repeat=length)
    )
    conversations = {
        conv_id: [
            (turn, role, text.format(turn))
            for turn, (role, text) in enumerate(sequence)
        ]
        for conv_id, sequence in enumerate(sequences)
    }
    assert collect_sorted(
        audit_conversations(table(spark, conversations)), "*"
    ) == expected_audits(conversations)


def test_handles_edge_cases_across_batches_and_spilled_pages(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(1)
    roles = [*ROLES, *ROLES[1:3] * 3, None, "", " ", "User", "unknown"]
    texts = [
        None,
        "",
        " \t\n",
        "same.",
        "cut off",
        "Done!\r\n",
        "é?",
        "no ",
        *["text {}."] * 12,
    ]
    conversations = {
        conv_id: [
            (
                rng.choice([None, *range(-3, 30)]),
                rng.choice(roles),
                text and text.format(index),
            )
            for index, text in enumerate(rng.choices(texts, k=rng.randint(1, 30)))
        ]
        for conv_id in [None, 2**62 + 1, *range(150)]
    }
    conversations[-1] = [
        (None, "user", "Hi."),
        (2**60 + 1, "user", "Hi."),
        (2**60 + 4, None, "a."),
    ]
    conversations[-2] = [(None, "user", "No turn is known.")] * 2
    turns = with_conflicting_columns(table(spark, conversations))
    turns = turns.withColumns(
        dict.fromkeys(["fault", "pass_no", "cost"], lit("theirs"))
    )
    assert collect_sorted(
        audit_conversations(turns, turns, page_rows=4), "*"
    ) == expected_audits(conversations)


def test_repair_returns_expected_edits_and_turns(spark):
    rows = [
        (0, "system", "Be brief."),
        (1, "assistant", "Hello."),
        (2, "user", "Why is"),
        (3, "user", "Why is"),
        (5, "user", "Because."),
    ]
    edits = repair_conversations(table(spark, {7: rows}))
    assert collect_sorted(
        edits, "position", "edit", "cost", "fault", "turn", "given_role", "role"
    ) == [
        (0, "K", 0, None, 0, "system", "system"),
        (1, "I", 3, None, None, None, "user"),
        (2, "K", 0, None, 1, "assistant", "assistant"),
        (3, "K", 3, "truncated", 2, "user", "user"),
        (4, "D", 4, "duplicate", 3, "user", None),
        (5, "R", 3, None, 5, "user", "assistant"),
    ]
    texts = [
        text
        for _, text in collect_sorted(get_repaired_turns(edits), "position", "text")
    ]
    assert texts == ["Be brief.", "", "Hello.", "Why is", "Because."]
    assert (
        len(re.findall(r"^\(\d+\) Exchange", get_physical_plan(edits), re.MULTILINE))
        == 1
    )


def test_audit_uses_one_shuffle_and_one_python_stage(spark):
    plan = get_physical_plan(
        audit_conversations(table(spark, {1: [(0, "user", "Hi.")]}))
    )
    assert re.findall(r"(?m)^\(\d+\) (Exchange|MapInPandas)", plan) == [
        "Exchange",
        "MapInPandas",
    ]


def test_handles_large_conversation_and_long_text(spark):
    n_rows = 120_000
    long_text = "word " * 2_000_000 + "end."
    role = when(col("id") % 2 == 0, "user").otherwise("assistant")
    turn_ids = spark.range(n_rows).where("id != 70001")
    turns = turn_ids.select(lit(1), "id", role, format_string("text %d.", "id"))
    turns = table(spark, {2: [(0, "user", long_text)]}).union(turns)
    large_conv_result, long_text_result = collect_sorted(
        audit_conversations(turns, page_rows=10_000), "*"
    )
    lines = [
        f"{('user', 'assistant')[turn % 2]}:text {turn}." for turn in range(n_rows)
    ]
    lines[70001] = "assistant:"
    audit = "K" * 70001 + "I" + "K" * (n_rows - 70002)
    assert large_conv_result == (
        1,
        1,
        0,
        0,
        0,
        1,
        3,
        audit,
        sha256("\n".join(lines).encode()),
    )
    assert long_text_result[-2:] == (
        "KI",
        sha256(f"user:{long_text}\nassistant:".encode()),
    )


def test_handles_empty_conversations(spark):
    empty_df = table(spark, {})
    expected_ids = spark.createDataFrame([(4,), (4,)], "conv_id long")
    assert (
        repair_conversations(empty_df).count()
        == audit_conversations(empty_df).count()
        == 0
    )
    assert collect_sorted(audit_conversations(empty_df, expected_ids), "*") == [
        (4, *[0] * 6, "", sha256(b""))
    ]


def test_pages_spill_to_shared_folder_and_are_cleaned_up(tmp_path):
    with PageStack(tmp_path.as_uri()) as edit_path:
        EditSearch(tmp_path.as_uri(), page_rows=10).trace(
            [("u", None), ("a", None)] * 25, edit_path
        )
        assert len(list(tmp_path.iterdir())) == 4
        assert b"".join(edit_path.drain()) == bytes([2, 3] * 25)
    with pytest.raises(InterruptedError), PageStack(
        tmp_path.as_uri()
    ) as interrupted_stack:
        for page in (b"one", b"two", b"three"):
            interrupted_stack.push(page)
        raise InterruptedError
    assert not list(tmp_path.iterdir())


def test_pages_stay_in_memory_when_spill_folder_is_inaccessible(caplog):
    with PageStack("unknown://store/scratch") as stack:
        for page in (b"one", b"two", b"three"):
            stack.push(page)
        assert list(stack.drain()) == [b"three", b"two", b"one"]
    assert "cannot open" in caplog.text

"""Tests for benchmark contamination detection against a brute-force reference."""

import random
from unittest.mock import patch

import pytest

from crestcast.llm import decontamination
from crestcast.llm.decontamination import find_contamination
from crestcast.llm.texts import hash_spans
from tests.llm.brute_force import contamination
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    sort_rows,
    collect_sorted,
    edge_case_rows,
    paragraphs,
    generate_text,
    with_conflicting_columns,
)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def assert_matches_brute_force(spark, rows, items, **options):
    result = find_contamination(
        documents(spark, rows), benchmark(spark, items), **options
    )
    expected = [(row[0], *contamination(row[1], items)) for row in rows]
    assert collect_sorted(
        result, "doc_id", "n_words", "n_hit", "item_ids"
    ) == sort_rows(expected)


def test_matching_ignores_case_and_punctuation(spark):
    items = [
        (10, "one two three four five six seven eight nine ten eleven"),
        (9, "Élan vital"),
    ]
    rows = [
        (
            1,
            "So: ONE, two-three\nfour (five) six_seven eight; nine TEN! eleven. Élan VITAL",
        ),
        (2, "one two three four five six seven eight nine"),
        (3, "ten eleven, élan vital"),
    ]
    result = find_contamination(
        documents(spark, rows).coalesce(1), benchmark(spark, items)
    )
    assert collect_sorted(
        result, "doc_id", "hit_spans", "item_ids", "contaminated"
    ) == [
        (1, [(1, 14)], ["10", "9"], True),
        (2, [], [], False),
        (3, [], [], False),
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 200, 40])
def test_finds_variable_length_items_across_block_sizes(spark, block_bytes):
    rng = random.Random(0)

    def random_text(n_words):
        return " ".join(rng.choices(["a", "B", "c.", "ü"], k=n_words))

    items = [(i, random_text(4 + i % 12)) for i in range(30)] + [
        (30, "z"),
        (31, "y z"),
        (32, "x y z"),
    ]
    rows = [
        (i, f"{random_text(i * 3)} {items[i % 33][1]} {random_text(i % 7)}")
        for i in range(70)
    ]
    assert_matches_brute_force(spark, rows, items, block_bytes=block_bytes)


def test_additional_passes_stage_hits_without_text(spark, as_if_large):
    items = [(i, generate_text(("first", i), 20)) for i in range(5)]
    with patch.object(
        decontamination, "staged", wraps=decontamination.staged
    ) as staged_spy:
        assert_matches_brute_force(
            spark, edge_case_rows()[:-1], items, block_bytes=200, blocks_per_pass=1
        )
    staged_dfs = [call.args[0] for call in staged_spy.call_args_list]
    assert len(staged_dfs) > 1 and all(
        df.columns == ["text_key", "found"] for df in staged_dfs
    )


def test_handles_edge_case_documents_and_items(spark):
    shared_text = paragraphs("twice", 1, "xb")
    items = [
        (1, shared_text),
        (1, shared_text),
        (2, shared_text),
        (3, None),
        (4, "?!"),
        (None, "345"),
    ]
    assert_matches_brute_force(
        spark, edge_case_rows(), [*items, (5, generate_text(("long", 8999), 20))]
    )


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()[:4]))
    result = find_contamination(docs, benchmark(spark, []))
    assert_columns_preserved(result, "n_words", "contaminated")
    assert result.filter("contaminated").count() == 0
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).count()
        == 0
    )


def test_search_shifts_skip_most_words(monkeypatch):
    searcher = decontamination._Searcher(
        [(["1"], [generate_text("item", 50).encode()])], 10
    )
    span_counts = []

    def counting_hash_spans(data, starts, ends):
        span_counts.append(len(starts))
        return hash_spans(data, starts, ends)

    monkeypatch.setattr(decontamination, "hash_spans", counting_hash_spans)
    searcher.search([generate_text("text", 20_000).encode()], [None])
    assert sum(span_counts) < 8000

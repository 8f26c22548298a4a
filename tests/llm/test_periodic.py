"""Tests for grammar-based longest common extensions and run detection against brute force."""

import os
from itertools import combinations
from operator import mul

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crestcast.llm import periodic
from crestcast.llm.grammar import Grammar
from crestcast.llm.periodic import collapse_periodic_runs, find_runs
from crestcast.llm.queries import describe_periodic_runs
from tests.llm import brute_force
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    sort_rows,
    collect_sorted,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

repeated_strings = st.builds(mul, st.text("abc", max_size=5), st.integers(1, 7))
nested_repeats = st.builds(
    mul, st.lists(repeated_strings, max_size=3).map("".join), st.integers(1, 5)
)


def encode_with_sentinels(text):
    return np.array([0, *map(ord, text), 1])


def fibonacci_word(length):
    previous, word = "a", "ab"
    while len(word) < length:
        previous, word = word, word + previous
    return word[:length]


def expand_symbol(grammar, symbol):
    if grammar.length[symbol] == 1:
        return [symbol]
    left = expand_symbol(grammar, grammar.left[symbol])
    power = grammar.power[symbol]
    return (
        left + expand_symbol(grammar, grammar.right[symbol])
        if power == 1
        else left * power
    )


@settings(deadline=None)
@given(nested_repeats)
def test_grammar_round_trips_and_computes_longest_common_extensions(text):
    terminals = encode_with_sentinels(text[:90]).tolist()
    grammar = Grammar(np.array(terminals))
    assert expand_symbol(grammar, grammar.root) == terminals
    pairs = list(combinations(range(1, len(terminals)), 2))
    left_positions, right_positions = np.array(pairs, int).reshape(-1, 2).T
    expected_forward = [
        len(os.path.commonprefix([terminals[i:], terminals[j:]])) for i, j in pairs
    ]
    expected_backward = [
        len(os.path.commonprefix([terminals[:pos][::-1] for pos in pair]))
        for pair in pairs
    ]
    assert (
        grammar.common_after(left_positions, right_positions).tolist()
        == expected_forward
    )
    assert (
        grammar.common_before(left_positions, right_positions).tolist()
        == expected_backward
    )


def test_repetitive_text_compresses_to_small_grammar():
    assert Grammar(encode_with_sentinels(fibonacci_word(200_000))).n_symbols < 500


@settings(deadline=None, max_examples=300)
@given(nested_repeats, st.integers(2, 5), st.integers(1, 9))
def test_runs_match_brute_force(text, min_repeats, min_words):
    boundaries = np.array([0, len(text) + 1])
    starts, ends, periods = find_runs(
        encode_with_sentinels(text), boundaries, min_repeats, min_words
    )
    expected, _ = brute_force.periodic_runs(text, min_repeats, min_words)
    assert list(zip(starts - 1, ends - starts, periods)) == expected


def test_batched_probes_find_all_runs(monkeypatch):
    monkeypatch.setattr(periodic, "PROBES_AT_ONCE", 7)
    word = fibonacci_word(300)
    starts, ends, periods = find_runs(
        encode_with_sentinels(word), np.array([0, 301]), 2, 2
    )
    assert (
        list(zip(starts - 1, ends - starts, periods))
        == brute_force.periodic_runs(word, 2, 2)[0]
    )


def test_run_descriptions_match_brute_force(spark):
    texts = [
        "go go go go go",
        "go go go go go go",
        "go\tgo\n go  go\x0bgo\r\ngo Go",
        "go go go go go go",
        "x a b a b a b a b y c d c d c d c d",
        "a a a a a a b " * 5,
        "b a b a b a b a a a a a a a",
        f"{generate_text('lead', 40)} {(generate_text('loop', 37) + ' ') * 6}{generate_text('tail', 9)}",
    ]
    rows = [*(row[:2] for row in edge_case_rows()[:-1]), *enumerate(texts, 100)]
    expected = [
        (doc_id, *brute_force.describe_runs(brute_force.WORD.findall(text or "")))
        for doc_id, text in rows
    ]
    result = describe_periodic_runs(documents(spark, rows).coalesce(1))
    assert collect_sorted(result, "*") == sort_rows(expected)


def test_collapses_long_period_run_in_long_text(spark):
    unit = " ".join(f"w{i}" for i in range(150_000))
    text = " ".join(["first", *[unit] * 4, "w0 last"])
    result = collapse_periodic_runs(documents(spark, [(1, text)])).first()
    assert result.runs == [(1, 600_001, 150_000)]
    assert (result.n_dropped, result.collapsed) == (450_001, f"first {unit} last")


def test_preserves_extra_columns_and_avoids_shuffle(spark):
    result = collapse_periodic_runs(
        with_conflicting_columns(documents(spark, edge_case_rows()))
    )
    assert_columns_preserved(result, "n_words")
    assert "Exchange" not in get_physical_plan(result)
    assert describe_periodic_runs(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="twice"):
        collapse_periodic_runs(result, min_repeats=1)

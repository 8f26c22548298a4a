"""Tests for substring deduplication and the Burrows-Wheeler transform (BWT) against brute force."""

import os
import random
from itertools import pairwise
from unittest.mock import Mock, patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from crestcast.llm import bwt, spill, substrings
from crestcast.llm.substrings import remove_repeated_substrings
from tests.llm.brute_force import without_repeated_strings
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    sort_rows,
    collect_sorted,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def assert_transform_sorts(strings, folder=None):
    lengths = np.array([len(string) for string in strings])
    data = np.frombuffer(b"".join(strings), np.uint8)
    transform = bwt.build_transform(data, np.r_[0, lengths.cumsum()], folder)
    suffixes = sorted(
        string[start:] for string in strings for start in range(len(string) + 1)
    )
    lcp_lengths = [
        min(len(os.path.commonprefix(pair)), bwt.LONGEST_PREFIX)
        for pair in pairwise(suffixes)
    ]
    assert transform.prefixes.tolist() == [0, *lcp_lengths]
    actual = [suffixes[row] for row in transform.suffix_rows(lengths)]
    assert actual == [
        string[start:] for string in strings for start in range(len(string))
    ]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.lists(st.sampled_from(b"ab\x00\xff"), max_size=14).map(bytes), min_size=1
    )
)
def test_bwt_sorts_all_suffixes_across_pages(strings):
    with patch.object(bwt, "_PAGE_ROWS", 4):
        assert_transform_sorts(strings)


def test_bwt_handles_rare_symbols_and_long_prefixes_and_removes_spill_files(tmp_path):
    common = b"a" * 300
    strings = [b"x" + common, b"x" + common[:20] + b"b", *[common] * 12, b"y" + common]
    assert_transform_sorts(strings, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_bwt_streams_spill_files_on_remote_filesystem(tmp_path, monkeypatch):
    mock_fs = Mock(wraps=SubTreeFileSystem(str(tmp_path), LocalFileSystem()))
    monkeypatch.setattr(spill, "open_store", lambda folder: (mock_fs, "."))
    with patch.object(bwt, "_PAGE_ROWS", 4):
        assert_transform_sorts(
            [b"abracadabra", b"cadabra", b"abra"], "hdfs://cluster/scratch"
        )
    assert mock_fs.open_output_stream.call_count == len(b"abracadabra") + 1
    assert not list(tmp_path.iterdir())


def assert_matches_brute_force(spark, rows, width):
    result = remove_repeated_substrings(documents(spark, rows), width)
    expected = without_repeated_strings([row[:2] for row in rows], width)
    actual = result.select("doc_id", "text", "n_removed", size("removed_spans"), "kept")
    assert collect_sorted(actual, "*") == sort_rows(expected)


def test_keeps_only_first_occurrence_of_substring(spark):
    rows = [(5, "--abcdef++"), (2, "abcdef"), (9, "abcde"), (7, "xabcdefyabcdef")]
    result = remove_repeated_substrings(documents(spark, rows), 6)
    assert collect_sorted(result, "doc_id", "removed_spans", "kept") == [
        (2, [], b"abcdef"),
        (5, [(2, 8)], b"--++"),
        (7, [(1, 7), (8, 14)], b"xy"),
        (9, [], b"abcde"),
    ]


@pytest.mark.parametrize("width", [1, 12, 100])
def test_spliced_and_periodic_texts_match_brute_force(spark, width):
    rng = random.Random(width)
    source = generate_text("stock", 400, "xb")
    starts_by_doc = [[rng.randrange(len(source)) for _ in range(4)] for _ in range(40)]
    texts = [
        "|".join(source[pos : pos + rng.randint(90, 130)] for pos in starts)
        for starts in starts_by_doc
    ]
    texts += [
        "a" * 99,
        "b" * 100,
        "c" * 101,
        "de" * 400,
        "fgh" * 30_000,
        generate_text("loop", 9) * 5,
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), width)


def test_splits_skewed_anchors_without_missing_duplicates(spark, monkeypatch):
    passage = generate_text("passage", 25)
    max_group_sizes = []
    rows = [
        (i, f"{generate_text(i, 20)} {passage} {generate_text(-i - 1, 20)}")
        for i in range(150)
    ]
    original_first_occurrences = substrings._first_occurrences

    def first_occurrences_spy(runs, width):
        max_group_sizes.append(
            runs.groupBy("anchor").count().agg(F.max("count")).first()[0]
        )
        return original_first_occurrences(runs, width)

    monkeypatch.setattr(substrings, "COLLECTION_RUNS", 40)
    monkeypatch.setattr(substrings, "_first_occurrences", first_occurrences_spy)
    assert_matches_brute_force(spark, rows, 100)
    assert max_group_sizes[0] <= 40


def test_duplicates_in_different_contexts_are_detected_only_by_bwt(spark, monkeypatch):
    def build_with_zero_lcp(*args):
        transform = bwt.build_transform(*args)
        return transform._replace(prefixes=transform.prefixes * 0)

    rows = [(i, f"{i}{generate_text('copy', 80)[:100]}{i}") for i in range(3)]
    assert_matches_brute_force(spark, rows, 100)
    monkeypatch.setattr(substrings, "build_transform", build_with_zero_lcp)
    assert (
        collect_sorted(remove_repeated_substrings(documents(spark, rows)), "n_removed")
        == [(0,)] * 3
    )


def test_handles_thousands_of_exact_duplicates(spark):
    text = generate_text("copy", 40)
    assert_matches_brute_force(spark, [(i, text) for i in range(3000)], 100)


def test_edge_case_rows_match_brute_force(spark):
    assert_matches_brute_force(spark, edge_case_rows(), 100)


def test_preserves_columns_and_handles_empty_input(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()[:4]))
    assert_columns_preserved(remove_repeated_substrings(docs), "kept")
    assert remove_repeated_substrings(documents(spark, [])).count() == 0

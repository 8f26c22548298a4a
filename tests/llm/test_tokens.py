"""Tests for token counts against the reference tokenizer libraries."""

import random

import numpy as np
import pytest
import sentencepiece
import tokenizers

from crestcast.llm.tokens import LengthTable, count_tokens
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    sort_rows,
    collect_sorted,
    edge_case_rows,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"

# Synthetic fragments that exercise edge cases in splitting on spaces.
EDGE_CASE_STRINGS = [
    *(
        " ",
        " ",
        " ",
        "  ",
        " " * 20,
        "\n",
        "\r\n",
        "\t",
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
        " ",
    ),
    *(
        "　",
        "▁",
        "▁▁",
        "<s>",
        "</s>",
        "<unk>",
        "<|endoftext|>",
        "<0x0A>",
        "'s",
        "the",
        "The",
    ),
    *("é", "é", "à", "ﬁ", "漢字", "да", "😀", "12345", "...", "x" * 60),
]


def load_reference_counter(name):
    if name.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(name))
        return lambda text: len(model.encode(text))
    model = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return lambda text: len(model.encode(text, add_special_tokens=False))


def assert_matches_reference_tokenizer(spark, rows, name, **options):
    reference_counter = load_reference_counter(name)
    result = count_tokens(documents(spark, rows), tokenizer_path(name), **options)
    expected = [
        (doc_id, text, reference_counter(text or "")) for doc_id, text, *_ in rows
    ]
    assert collect_sorted(result, "doc_id", "text", "n_tokens") == sort_rows(expected)


@pytest.mark.parametrize(
    "name", [SENTENCEPIECE_MODEL, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_edge_case_texts_match_reference_tokenizer(spark, name):
    rng = random.Random(0)
    texts = EDGE_CASE_STRINGS + [
        "".join(rng.choices(EDGE_CASE_STRINGS, k=rng.randrange(12)))
        for _ in range(6000)
    ]
    assert_matches_reference_tokenizer(
        spark, list(enumerate(texts)), name, sample_docs=500
    )


def test_handles_edge_case_rows_and_words_too_long_to_cache(spark):
    assert_matches_reference_tokenizer(
        spark, [*edge_case_rows(), *[(10, "\x01" * 70_000)] * 2], SENTENCEPIECE_MODEL
    )


def test_preserves_columns_avoids_shuffle_and_handles_empty_input(spark):
    result = count_tokens(
        with_conflicting_columns(documents(spark, edge_case_rows()[:4])),
        tokenizer_path(SENTENCEPIECE_MODEL),
    )
    assert_columns_preserved(result, "n_tokens")
    assert "Exchange" not in get_physical_plan(result)
    assert (
        count_tokens(documents(spark, []), tokenizer_path(SENTENCEPIECE_MODEL)).count()
        == 0
    )


def test_length_table_lookup_requires_matching_hash():
    table = LengthTable(1 << 16)
    hashes = np.array([5, 5 + (1 << 16), 6, 0], np.uint64)
    table.put(hashes[:3], np.array([3, 4, 0]))
    assert table.get(hashes).tolist() == [-1, 4, 0, -1]


def test_rejects_tokenizer_that_merges_across_words(spark, tmp_path):
    model = tokenizers.models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")])
    tokenizers.Tokenizer(model).save(str(tmp_path / "across.json"))
    with pytest.raises(ValueError, match="word by word"):
        count_tokens(documents(spark, []), str(tmp_path / "across.json"))

"""Tests for language identification against a reference PPM coder and on edge cases."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from crestcast.llm.language import (
    MAX_NODES_PER_WORKER,
    normalize_text,
    fit_languages,
    identify_languages,
)
from crestcast.llm.language_filter import filter_by_language
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    collect_sorted,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_tables_equal

LANGS = ("xa", "xb", "xc")
TRAINING = [(i, generate_text(i, 60, LANGS[i % 3]), LANGS[i % 3]) for i in range(30)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(documents(spark, TRAINING))


def reference_bits(training_texts, text, order):
    context_counts = defaultdict(Counter)
    for sample in (
        normalize_text(raw_text.encode(), order) for raw_text in training_texts
    ):
        for pos in range(order, len(sample)):
            for length in range(order + 1):
                context_counts[sample[pos - length : pos]][sample[pos]] += 1
    bits = 0.0
    normalized = normalize_text(text.encode(), order)
    for pos in range(order, len(normalized)):
        excluded = set()
        for counts in filter(
            None,
            (context_counts[normalized[pos - n : pos]] for n in range(order, -1, -1)),
        ):
            total = len(counts) + sum(
                n for byte, n in counts.items() if byte not in excluded
            )
            bits -= math.log2((counts[normalized[pos]] or len(counts)) / total)
            if normalized[pos] in counts:
                break
            excluded.update(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_coder(model):
    texts = [
        generate_text("new", 30),
        generate_text("new", 30, "xc"),
        "Zzyzx, 漢字 and QUEAU!",
        "a",
    ]
    bits, _ = model.fetch(*model.portions()).code_lengths(
        [text.encode() for text in texts]
    )
    for column, lang in enumerate(LANGS):
        training_texts = [text for _, text, label in TRAINING if label == lang]
        assert bits[:, column] == pytest.approx(
            [reference_bits(training_texts, text, 4) for text in texts]
        )


def test_next_byte_probabilities_sum_to_one(model):
    for tree in model.fetch(*model.portions()).trees.values():
        for context in (b"    ", b"thin", b"zzng", b"\xff\xff\xff\xff"):
            ngrams = (int.from_bytes(context) << 8) + np.arange(256)
            assert np.exp2(-tree.code_lengths(ngrams, 4)).sum() == pytest.approx(1)


def test_chunked_model_matches_full_model(spark, model):
    max_nodes = max(model.sizes.values()) // 2
    assert len(model.portions(max_nodes)) > len(LANGS)
    docs = documents(spark, edge_case_rows()[:-1]).coalesce(1)
    assert_tables_equal(
        identify_languages(docs, model, max_nodes), identify_languages(docs, model)
    )


def test_language_over_node_limit_is_scored_exactly_without_affecting_others(spark):
    rng = random.Random(0)
    characters = [chr(code) for code in range(0x4E00, 0x9FA5)]
    cjk_texts = ["".join(rng.choices(characters, k=1000)) for _ in range(200)]
    rows = [*TRAINING, *((i, text, "xd") for i, text in enumerate(cjk_texts, 100))]
    large_model = fit_languages(documents(spark, rows))
    assert large_model.sizes["xd"] > MAX_NODES_PER_WORKER
    texts = {
        "xa": generate_text("new", 30),
        "xd": cjk_texts[0][:20] + cjk_texts[1][:20],
    }
    for row in identify_languages(
        documents(spark, enumerate(texts.values())), large_model
    ).collect():
        assert row.text == texts[row.lang_pred]
        training_texts = [text for _, text, lang in rows if lang == row.lang_pred]
        n_bits = row.bits_per_byte * len(normalize_text(row.text.encode(), 0))
        assert n_bits == pytest.approx(reference_bits(training_texts, row.text, 4))


def test_filter_drops_labelled_junk_and_unwanted_languages_and_corrects_labels(spark):
    rng = random.Random(0)
    clean = [
        (i, generate_text(i, 3 + i % 90, LANGS[i % 3]), LANGS[i % 3])
        for i in range(600)
    ]
    junk = [
        (i, "".join(rng.choices("thanerio ", k=400)), "xa") for i in range(600, 606)
    ]
    mislabelled = [
        (700, generate_text(700, 40, "xb"), "xa"),
        (701, generate_text(701, 40, "xa"), None),
    ]
    filtered_df = filter_by_language(
        documents(spark, clean + junk + mislabelled), ["xa", "xb"]
    )
    expected = [(doc_id, lang) for doc_id, _, lang in clean if lang != "xc"] + [
        (700, "xb"),
        (701, "xa"),
    ]
    assert collect_sorted(filtered_df, "doc_id", "lang") == expected


def test_model_is_independent_of_row_order_and_partitioning(spark, model, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    refit_model = fit_languages(documents(spark, TRAINING[::-1]).repartition(3))
    assert tuple(refit_model.sizes) == LANGS and min(refit_model.sizes.values()) > 100
    actual_trees, expected_trees = (
        m.fetch(*m.portions()).trees.values() for m in (refit_model, model)
    )
    for actual, expected in zip(actual_trees, expected_trees, strict=True):
        np.testing.assert_array_equal(
            [actual.keys, actual.byte_bits], [expected.keys, expected.byte_bits]
        )


def test_prediction_uses_full_text(spark, model):
    text = (
        f"{generate_text('opening', 3000, 'xb')} {generate_text('body', 200_000, 'xa')}"
    )
    assert (
        identify_languages(documents(spark, [(1, text, "xc")]), model).first().lang_pred
        == "xa"
    )


def test_handles_edge_case_rows(spark, model):
    result = identify_languages(documents(spark, edge_case_rows()), model)
    expected = [
        "xa",
        "xa",
        "xa",
        "und",
        "und",
        "und",
        "und",
        "xb",
        "xb",
        "xc",
        "xc",
        "und",
        "xa",
    ]
    actual = collect_sorted(result, "doc_id", "lang_pred", "score")
    assert [row[1:] for row in actual] == [
        (lang, float(lang != "und")) for lang in expected
    ]
    assert set(fit_languages(documents(spark, edge_case_rows())).sizes) == set(LANGS)


def test_breaks_ties_alphabetically(spark):
    docs = documents(spark, [(1, "same words", "zz"), (2, "same words", "aa")])
    assert (
        collect_sorted(
            identify_languages(docs, fit_languages(docs)), "lang_pred", "score"
        )
        == [("aa", 0.5)] * 2
    )


def test_preserves_extra_columns_and_handles_empty_input(spark, model):
    docs = with_conflicting_columns(documents(spark, TRAINING[:1]))
    empty_df = documents(spark, [])
    assert_columns_preserved(
        identify_languages(docs, fit_languages(docs)), "score", "lang_pred"
    )
    assert collect_sorted(
        identify_languages(docs, fit_languages(empty_df)), "lang_pred", "score"
    ) == [("und", 0)]
    assert identify_languages(empty_df, model).count() == 0

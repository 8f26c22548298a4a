"""Tests for quality counts against brute force and for the cutoffs' false rejection bound."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, count_if, lit

from crestcast.llm import quality
from crestcast.llm.quality import apply_cutoffs, calibrate_cutoffs, measure_quality
from tests.llm.brute_force import quality_counts
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    sort_rows,
    collect_sorted,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def exact_cdf(k, n, p=Fraction(1, 20)):
    return float(sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)))


def test_counts_match_brute_force_on_random_and_edge_case_texts(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "a\n",
        "\n",
        " \n",
        "\t",
        "\r",
        "\v",
        "#|",
        "é😀 ",
        "\xa0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)]
    texts += [
        "a " * 8,
        "a " * 9,
        generate_text(0, 19),
        generate_text(0, 20),
        f"{generate_text(1, 9)} {generate_text(2, 42)} {generate_text(1, 9)}",
    ]
    rows = [*enumerate(texts, 100), *edge_case_rows()]
    expected = [(row[0], *quality_counts(row[1])) for row in rows]
    assert collect_sorted(
        measure_quality(documents(spark, rows)), "doc_id", *COUNT_COLUMNS
    ) == sort_rows(expected)


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 1), (0, 90), (3, 200), (60, 1000), (40, 40), (9_999, 200_000)]
    df = spark.createDataFrame(cases, "k long, n long")
    actual = [
        p
        for (p,) in df.select(quality.binomial_cdf(col("k"), col("n"), 0.05)).collect()
    ]
    assert actual[:-1] == pytest.approx(
        [exact_cdf(*case) for case in cases[:-1]], rel=1e-9
    )
    assert actual[-1] == pytest.approx(0.4986, abs=1e-3)


def make_good_documents(spark, stratum_sizes):
    """Build document metrics for strata of given sizes, with symbols per word uniform in [0, 0.5)."""
    rng = random.Random(0)
    rows = [
        (lang, rng.randrange(5000))
        for lang, size in stratum_sizes.items()
        for _ in range(size)
    ]
    df = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)],
        "doc_id long, lang string, n_symbols long",
    )
    constants = dict(
        n_words=10_000, word_chars=50_000, n_capitals=0, n_lines=1, n_dup_lines=0
    )
    constants |= dict(n_repeat_words=0, base_failed=False, quality=1)
    return df.withColumns({name: lit(value) for name, value in constants.items()})


def test_selects_strictest_level_per_stratum_under_bonferroni_correction(spark):
    metrics_df = make_good_documents(spark, {"large": 1500, None: 200, "small": 30})
    rule = quality.RULES["max_symbols_per_word"]
    expected = []
    for lang in ("large", None):
        symbol_rates = [
            row.n_symbols / row.n_words
            for row in metrics_df.collect()
            if row.lang == lang
        ]
        ratio = (rule.strictest / rule.most_lenient) ** (1 / (quality.N_LEVELS - 1))
        cutoffs = [
            rule.most_lenient * ratio**level for level in range(quality.N_LEVELS)
        ]
        rejection_counts = [
            sum(rate > cutoff for rate in symbol_rates) for cutoff in cutoffs
        ]
        certified_counts = [
            k
            for k in rejection_counts
            if k < 0.05 * len(symbol_rates)
            and exact_cdf(k, len(symbol_rates)) <= 0.1 / 3
        ]
        expected.append((lang, len(certified_counts) - 1, certified_counts[-1]))
    cutoffs = calibrate_cutoffs(metrics_df, metrics_df.select("doc_id", "quality"))
    assert collect_sorted(cutoffs, "stratum", "level", "n_rejected") == expected
    rejection_counts_df = (
        apply_cutoffs(metrics_df, cutoffs)
        .groupBy("lang", "level")
        .agg(count_if(~col("kept")))
    )
    assert collect_sorted(rejection_counts_df, "*") == sort_rows(
        [*expected, ("small", None, 0)]
    )


def test_population_false_rejection_rate_is_bounded_across_strata(spark):
    metrics_df = make_good_documents(spark, {f"lang{i}": 400 for i in range(40)})
    cutoffs = calibrate_cutoffs(
        metrics_df, metrics_df.select("doc_id", "quality"), max_false_rejection=0.28
    )
    false_rejection_rates = [
        1 - 2 * row.max_symbols_per_word for row in cutoffs.collect()
    ]
    assert len(false_rejection_rates) == 40 and 0.1 < max(false_rejection_rates) <= 0.28


def test_calibrated_cutoffs_reject_junk(spark):
    # Synthetic junk: prose with symbols between words, and all-uppercase prose.
    junk = [
        (-1, generate_text("junk", 50).replace(" ", " | ")),
        (-2, generate_text("loud", 50).upper()),
    ]
    metrics_df = measure_quality(
        documents(spark, [*((i, generate_text(i, 50)) for i in range(80)), *junk])
    )
    edge_case_labels = [(None, 1), (0, None), (1, 1), (-1, 0), (-1, 1), (999, 1)]
    labels = spark.createDataFrame(
        [*((i, 1) for i in range(80)), *edge_case_labels], "doc_id long, quality int"
    )
    cutoffs = calibrate_cutoffs(metrics_df, labels)
    assert collect_sorted(cutoffs, "n_good") == [(80,)]
    assert collect_sorted(
        apply_cutoffs(metrics_df, cutoffs).filter("not kept"), "doc_id"
    ) == [(-2,), (-1,)]


@pytest.mark.parametrize("rows", [edge_case_rows()[:-1], []], ids=["odd", "empty"])
def test_applies_only_base_rules_without_labels(spark, rows):
    metrics_df = measure_quality(with_conflicting_columns(documents(spark, rows)))
    cutoffs = calibrate_cutoffs(
        metrics_df, spark.createDataFrame([], "doc_id long, quality int")
    )
    result = apply_cutoffs(metrics_df, cutoffs)
    assert collect_sorted(result, "doc_id", "kept") == sort_rows(
        (r[0], not quality_counts(r[1])[-1]) for r in rows
    )
    if rows:
        assert_columns_preserved(result, "n_words", "base_failed", "kept", "level")

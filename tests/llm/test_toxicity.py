"""Tests for the toxicity classifier and its counterfactual penalty. All sentences are synthetic."""

import random

import numpy as np
import pytest

from crestcast.llm import toxicity
from crestcast.llm.toxicity import (
    IDENTITY_TERMS,
    generate_counterfactuals,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    edge_case_rows,
    with_conflicting_columns,
)

# Fictional identity groups. The labels in the `skewed` fixture are biased against the first.
GROUPS = ("martians", "venusians", "jovians", "saturnians")
INSULTS = ("idiots", "clowns", "losers")
NEUTRAL = ("teachers", "neighbours", "cooks", "singers")


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def make_sentence(group, word):
    return f"Well then. The {group} next door are {word}."


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(0)
    toxic = [make_sentence(GROUPS[0], rng.choice(INSULTS)) for _ in range(150)]
    non_toxic = [
        make_sentence(rng.choice(GROUPS[1:]), rng.choice(NEUTRAL)) for _ in range(150)
    ]
    texts = [(i, f"{text} Note {i}.") for i, text in enumerate(toxic + non_toxic)]
    return documents(spark, texts), labels(
        spark, [(i, int(i < 150)) for i in range(300)]
    )


def test_counterfactual_penalty_debiases_neutral_mentions_and_still_flags_insults(
    skewed,
):
    baseline, debiased = (
        fit_toxicity(*skewed, [GROUPS], weight) for weight in (0.0, 1.0)
    )
    neutral = [make_sentence(group, "here").encode() for group in GROUPS]
    insulting = [make_sentence(group, "idiots").encode() for group in GROUPS]
    assert baseline.scores(neutral)[0] > 0.9 and np.ptp(baseline.scores(neutral)) > 0.8
    assert (
        debiased.scores(neutral).max() < 0.7 and np.ptp(debiased.scores(neutral)) < 0.01
    )
    assert debiased.scores(insulting).min() > 0.9


def test_generates_counterfactuals_only_for_sentences_with_identity_terms():
    terms = [group.encode() for group in GROUPS]
    groups = dict.fromkeys(terms, terms)
    assert sorted(generate_counterfactuals(b"Hello. Martians cook! Bye", groups)) == [
        (b"martians cook", other + b" cook") for other in sorted(terms[1:])
    ]
    assert generate_counterfactuals(b"Antimartians cook", groups) == []


def test_max_examples_limits_training_set(skewed):
    assert len(fit_toxicity(*skewed, max_examples=4).features) == 0


def test_retains_all_predictive_features_in_large_vocabulary(spark):
    rng = random.Random(0)
    words = [f"{i:04}x" for i in range(3000)]
    toxic = [" ".join(rng.sample(words, 1500)) for _ in range(80)]
    texts = list(enumerate([*toxic, *(f"harmless note {i}" for i in range(80))]))
    labels_df = labels(spark, [(i, int(i < 80)) for i, _ in texts])
    model = fit_toxicity(documents(spark, texts), labels_df)
    assert (
        model.scores([word.encode() for word in words]) > model.scores([b"unseen"])
    ).all()


@pytest.mark.parametrize("collected_entries", [0, toxicity.COLLECTED_ENTRIES])
def test_fit_matches_dense_solver(spark, monkeypatch, collected_entries):
    monkeypatch.setattr(toxicity, "COLLECTED_ENTRIES", collected_entries)
    # "aa" is an identity term and "zz" is an insult. Both are too short to produce prefix features.
    rows = [("aa zz", 1)] * 20 + [("aa zz", 0), ("zz zz", 1), ("aa", 1), ("", 1)] * 4
    rows += [("aa", 0), ("", 0), ("", 0), ("", 0), ("", 0)] * 9
    texts = [(i, f"{text} {i}") for i, (text, _) in enumerate(rows)]
    labels_df = labels(spark, [(i, label) for i, (_, label) in enumerate(rows)])
    model = fit_toxicity(documents(spark, texts), labels_df, [("aa", "bb", "cc")], 0.05)

    tokenized = [text.split() for _, text in texts]
    y = np.array([label for _, label in rows])
    x = np.sqrt(
        [
            [200 * doc.count(w) / (len(doc) + 50) for w in ("aa", "zz")]
            for doc in tokenized
        ]
    )
    x = np.c_[x, np.ones(len(x))]
    penalty = np.diag([0.1 + 2 * 0.05 * 2 * x[:, 0] @ x[:, 0], 0.1, 0.001])
    weights = np.zeros(3)
    for _ in range(30):
        scores = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * scores * (1 - scores)) @ x + penalty
        weights -= np.linalg.solve(hessian, x.T @ (scores - y) + penalty @ weights)
    assert model.scores([text.encode() for _, text in texts]) == pytest.approx(
        scores, abs=1e-6
    )


def test_counterfactuals_substitute_all_other_terms_in_category():
    groups = {
        term.encode(): [t.encode() for t in category]
        for category in IDENTITY_TERMS
        for term in category
    }
    assert len(groups) == sum(map(len, IDENTITY_TERMS))
    for term, category in groups.items():
        assert {other for _, other in generate_counterfactuals(term, groups)} == set(
            category
        ) - {term}


def test_handles_edge_case_rows_and_labels(spark, skewed):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    edge_case_labels = labels(
        spark, [(1, 0), (1, 1), (3, 0), (7, None), (None, 1), (8, 0), (-9, 0), (99, 1)]
    )
    for model in (fit_toxicity(docs, edge_case_labels), fit_toxicity(*skewed)):
        result = score_toxicity(docs, model)
        assert_columns_preserved(result, "score")
        scores = result.select("text", "score").collect()
        assert len(scores) == len(edge_case_rows()) and all(
            0 <= score <= 1 for _, score in scores
        )
        assert (
            len(set(scores)) == len(dict(scores))
            and dict(scores)[None] == dict(scores)[""]
        )


def test_handles_empty_and_single_class_training_sets(spark, skewed):
    docs, labels_df = skewed
    untrained = fit_toxicity(documents(spark, []), labels(spark, []))
    assert untrained.scores([b"idiots", b""]).tolist() == [0.5, 0.5]
    assert (
        fit_toxicity(docs, labels_df.filter("toxic = 0")).scores([b"idiots"])[0] < 0.01
    )
    assert score_toxicity(documents(spark, []), untrained).count() == 0

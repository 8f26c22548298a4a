"""Tests for each operator's production query on the sample tables."""

import zlib

import pandas as pd
import pyarrow.parquet as pq
import pytest
import sentencepiece
from pyspark.sql.functions import col, lit, when

from crestcast.llm import queries, queries_sql
from crestcast.llm.__main__ import main
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    collect_sorted,
    generate_text,
    sha256,
    tokenizer_path,
)
from tests.support import assert_tables_equal, executed_plans, run_sql, sample_dir


@pytest.fixture(scope="module")
def data_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="module")
def docs(data_dir):
    """Return the documents joined with their labels, indexed by doc_id."""
    tables = (
        pd.read_parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    merged = pd.merge(*tables, how="left").set_index("doc_id").sort_index()
    return merged.assign(
        held_out=[zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in merged.index]
    )


@pytest.fixture(scope="module")
def n_tokens(docs):
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path(queries.TOKENIZER_FILE)
    )
    return [len(ids) for ids in tokenizer.encode(list(docs.text))]


def to_pandas_by_id(df):
    return df.toArrow().to_pandas().set_index("doc_id").sort_index()


@pytest.mark.parametrize("name", ["deduplicated_lines", "benchmark_contamination"])
def test_cli_output_matches_reference_sql(spark, data_dir, tmp_path, name):
    main([name, "--data", data_dir, "--output", str(tmp_path)])
    tables = {
        t: pq.read_table(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark")
    }
    expected = run_sql(getattr(queries_sql, name.upper()), data_dir, **tables)
    assert_tables_equal(spark.read.parquet(f"{tmp_path}/{name}.parquet"), expected)


def test_language_accuracy_on_held_out_documents(spark, data_dir, docs):
    result = to_pandas_by_id(queries.document_languages(spark, data_dir))
    assert result.held_out.equals(docs.held_out) and result.score.between(0, 1).all()
    assert (result.lang_pred == docs.lang)[docs.held_out].mean() > 0.99


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(spark):
    data_dir = sample_dir("sf0.1")
    result = to_pandas_by_id(queries.toxicity_scores(spark, data_dir))
    assert (result.predicted == (result.score >= 0.7)).all()
    held_out_df = (
        pd.read_parquet(f"{data_dir}/labels.parquet")
        .join(result, "doc_id")
        .query("held_out")
    )
    positive_rates = held_out_df.groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.88 and positive_rates[0] < 0.005


@pytest.mark.parametrize("query", [queries.document_languages, queries.toxicity_scores])
def test_held_out_labels_do_not_leak_into_predictions(spark, data_dir, tmp_path, query):
    wrong_labels = {
        "documents": ("lang", lit("zz")),
        "labels": ("toxic", 1 - col("toxic")),
    }
    for table, (column, value) in wrong_labels.items():
        corrupted_label = when(queries.is_held_out(), value).otherwise(col(column))
        df = queries.read_table(spark, data_dir, table).withColumn(
            column, corrupted_label
        )
        df.write.parquet(f"{tmp_path}/{table}.parquet")
    before, after = (
        to_pandas_by_id(query(spark, path)) for path in (data_dir, str(tmp_path))
    )
    pd.testing.assert_frame_equal(before, after, atol=1e-5)


def test_token_counts(spark, data_dir, docs, n_tokens):
    byte_counts = [len(text.encode()) for text in docs.text]
    expected = list(
        zip(docs.index, byte_counts, n_tokens, [n > 4096 for n in n_tokens])
    )
    assert collect_sorted(queries.token_counts(spark, data_dir), "*") == expected


def test_quality_verdicts(spark, data_dir, docs):
    result = to_pandas_by_id(queries.quality_verdicts(spark, data_dir))
    counts = list(result.iloc[:, :6].itertuples(index=False))
    assert counts == [brute_force.quality_counts(text) for text in docs.text]
    assert not result.kept[result.base_failed].any()
    cutoffs_apply = ~result.base_failed & result.level.notna()
    pass_rates = result.kept[cutoffs_apply].groupby(docs.quality).mean()
    assert pass_rates[1] >= 0.95 and pass_rates[0] < 0.1


def test_shards_are_balanced_and_colocate_duplicate_texts(spark, data_dir, docs):
    result = to_pandas_by_id(queries.document_shards(spark, data_dir))
    assert list(result.text_crc32) == [zlib.crc32(text.encode()) for text in docs.text]
    assert set(result.groupby("shard").size()) == {62, 63}
    assert result.shard.groupby(docs.text).nunique().max() == 1


def test_near_duplicate_classes(spark, data_dir, docs):
    expected = [
        (row[0], *row[2:]) for row in brute_force.similarity_classes(docs.text.items())
    ]
    result = queries.near_duplicate_classes(spark, data_dir)
    assert (
        collect_sorted(result, "doc_id", "class_id", "class_size", "n_links")
        == expected
    )


def test_near_duplicate_classes_match_exact_join_on_largest_sample(spark):
    data_dir = sample_dir("sf0.1")
    docs_table = pq.read_table(f"{data_dir}/documents.parquet")
    expected = run_sql(
        queries_sql.NEAR_DUPLICATE_CLASSES, data_dir, documents=docs_table
    )
    assert any(expected["n_links"].to_pylist())
    assert_tables_equal(queries.near_duplicate_classes(spark, data_dir), expected)


def test_repeated_substrings(spark, data_dir, docs):
    deduped_rows = brute_force.without_repeated_strings(list(docs.text.items()), 100)
    expected = [
        (doc_id, len(text.encode()), *counts, sha256(deduped))
        for doc_id, text, *counts, deduped in deduped_rows
    ]
    assert collect_sorted(queries.repeated_substrings(spark, data_dir), "*") == expected


def test_packed_sequences_preserve_all_tokens(spark, data_dir, n_tokens):
    pieces = to_pandas_by_id(queries.packed_sequences(spark, data_dir))
    assert list(pieces.n_tokens.groupby("doc_id").sum()) == n_tokens
    loads = pieces.groupby("bin_id").n_tokens.sum()
    assert loads.max() <= 2048 and loads.mean() > 0.98 * 2048


def test_packing_matches_brute_force_and_separates_near_duplicates(spark, tmp_path):
    texts = [f"{generate_text('copied', 60)} v{i}" for i in range(4)]
    texts += [generate_text(i, 5 + 37 * i) for i in range(4, 30)]
    rows = [(i, text, "xa", f"source {i % 7}") for i, text in enumerate(texts)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path(queries.TOKENIZER_FILE)
    )
    sizes = [len(ids) for ids in tokenizer.encode(texts)]
    doc_metadata = [
        (i, size, i % 7, i if i >= 4 else 0) for i, size in enumerate(sizes)
    ]
    pieces = queries.packed_sequences(spark, str(tmp_path))
    expected = brute_force.best_fit_bins(doc_metadata, 2048)
    assert (
        collect_sorted(pieces, "doc_id", "piece_no", "bin_id", "bin_offset") == expected
    )
    assert len({bin_id for _, _, bin_id, _ in expected[:4]}) == 4


@pytest.mark.parametrize(
    "query",
    [queries.quality_verdicts, queries.document_shards, queries.deduplicated_lines],
)
def test_quality_sharding_and_line_deduplication_avoid_python_udfs(spark, query):
    with executed_plans(spark) as plans:
        query(spark, sample_dir("sf0.001")).write.format("noop").mode("append").save()
    assert plans and not any(
        node in "".join(plans) for node in ("Python", "Pandas", "InArrow")
    )

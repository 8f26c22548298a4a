"""Tests for each stage of the corpus pipeline."""

import pytest

import corpus_pipeline
from crestcast.llm.frames import staged
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    collect_sorted,
    edge_case_rows,
    paragraphs,
    generate_text,
    with_conflicting_columns,
)

QUESTION = generate_text("question", 15)


@pytest.fixture
def data_dir(spark, tmp_path):
    items = spark.createDataFrame(
        [(1, QUESTION), (2, None)], "item_id long, text string"
    )
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def iter_stage_results(spark, docs, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        docs = staged(stage(spark, docs, data_dir))
        yield docs


def collect_ids(df):
    return [doc_id for (doc_id,) in collect_sorted(df, "doc_id")]


def test_each_stage_removes_only_targeted_content(spark, data_dir):
    article = generate_text("article", 200)
    boilerplate = paragraphs("notice", 3)
    rows = [
        (1, article),
        (2, f"{boilerplate}\n{generate_text(2, 30)}"),
        (3, generate_text(3, 80, "xb"), "xb"),
        (4, "404 ### 500"),
        (5, f"{generate_text(5, 30)}\n{boilerplate}"),
        (6, boilerplate),
        (7, f"{article} thus"),
        (8, f"{generate_text(8, 40)} {QUESTION.upper()}"),
    ]
    docs = documents(spark, rows)
    known_lang_df, trimmed_df, deduped_df, decontaminated_df, packed_df = (
        iter_stage_results(spark, docs, data_dir)
    )
    assert collect_ids(known_lang_df) == [1, 2, 3, 5, 6, 7, 8]
    assert collect_ids(trimmed_df) == [1, 2, 3, 5, 7, 8]
    assert collect_sorted(trimmed_df.filter("doc_id = 5"), "text", "n_chars") == [
        (generate_text(5, 30), len(generate_text(5, 30)))
    ]
    assert collect_ids(deduped_df) == [1, 2, 3, 5, 8]
    assert collect_ids(decontaminated_df) == collect_ids(packed_df) == [1, 2, 3, 5]
    assert all(
        result.dtypes == docs.dtypes
        for result in (known_lang_df, trimmed_df, deduped_df, decontaminated_df)
    )

    docs.write.parquet(f"{data_dir}/documents.parquet")
    assert collect_sorted(corpus_pipeline.run(spark, data_dir), "*") == collect_sorted(
        packed_df, "*"
    )


def test_reruns_only_stages_that_failed_or_have_changed_input(
    spark, data_dir, tmp_path, monkeypatch, capsys
):
    rows = [
        (1, generate_text(1, 40)),
        (2, f"{generate_text(2, 40)} {QUESTION}"),
        (3, generate_text(3, 40)),
    ]
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    output_dir, (*upstream_stages, (last_stage, _)) = (
        tmp_path / "output",
        corpus_pipeline.STAGES,
    )

    def count_attempts():
        return [
            len(list((output_dir / name).iterdir()))
            for name, _ in corpus_pipeline.STAGES
        ]

    def failing_stage(spark, docs, data_dir):
        return docs.selectExpr("cast(raise_error('stopped') AS long) AS doc_id")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(
            corpus_pipeline, "STAGES", [*upstream_stages, (last_stage, failing_stage)]
        )
        corpus_pipeline.run_with_checkpoints(spark, data_dir, str(output_dir))
    assert collect_ids(
        corpus_pipeline.run_with_checkpoints(spark, data_dir, str(output_dir))[
            last_stage
        ]
    ) == [1, 3]
    assert count_attempts() == [1, 1, 1, 1, 2]

    new_item_df = spark.createDataFrame(
        [(3, generate_text(3, 12))], "item_id long, text string"
    )
    new_item_df.write.parquet(f"{data_dir}/benchmark.parquet", mode="append")
    corpus_pipeline.main(["--data", data_dir, "--output", str(output_dir)])
    assert f"{last_stage}: 1 rows" in capsys.readouterr().out
    assert count_attempts() == [1, 1, 1, 2, 3]


def test_handles_edge_case_rows_with_conflicting_columns(spark, data_dir):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    *filtered_dfs, packed_df = iter_stage_results(spark, docs, data_dir)
    for result in filtered_dfs:
        assert result.columns == docs.columns
        assert_columns_preserved(result)
    assert collect_ids(filtered_dfs[0]) == [-9, 1, 2, 7, 7, 8, 8, None]
    assert (
        collect_ids(filtered_dfs[-1])
        == collect_ids(packed_df.filter("piece_no = 0"))
        == [-9, 1, 7, 8, 8]
    )


def test_downstream_stages_keep_null_and_blank_texts(spark, data_dir):
    docs = documents(spark, [(1, None, None, None), (2, ""), (None, " \n")])
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert collect_ids(stage(spark, docs, data_dir)) == [1, 2, None]


def test_keeps_texts_with_letters_when_no_language_labels_exist(spark, data_dir):
    docs = documents(spark, [(1, "words", None), (2, "12", None), (3, None, None)])
    assert collect_ids(corpus_pipeline.keep_known_languages(spark, docs, data_dir)) == [
        1
    ]


def test_rejects_script_unseen_in_training(spark, data_dir):
    docs = documents(
        spark,
        [
            (1, generate_text(1, 300)),
            (2, generate_text(2, 50), None),
            (3, generate_text(3, 50, "xc"), None),
        ],
    )
    assert collect_ids(corpus_pipeline.keep_known_languages(spark, docs, data_dir)) == [
        1,
        2,
    ]


def test_handles_empty_input(spark, data_dir):
    assert all(
        result.isEmpty()
        for result in iter_stage_results(spark, documents(spark, []), data_dir)
    )

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output. All but the last preserve the ``documents`` schema,
including any extra columns. Empty input produces empty output at every stage.
"""

from argparse import ArgumentParser
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when, xxhash64

from crestcast.llm.decontamination import find_contamination
from crestcast.llm.frames import (
    staged,
    load_or_build_table,
    unwrap_columns,
    wrap_columns,
)
from crestcast.llm.language_filter import filter_by_language
from crestcast.llm.lines import remove_repeated_lines
from crestcast.llm.packing import pack_documents
from crestcast.llm.queries import (
    read_table,
    repartition_small_table,
    resolve_tokenizer_path,
)
from crestcast.llm.similarity import drop_near_duplicates
from crestcast.llm.tokens import count_tokens
from crestcast.session import build_session
from crestcast.sources.storage import compute_version


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Filter documents to ``languages`` (default: all trained languages) and set ``lang``.

    Each document is scored by trees that were not trained on it, against its language's held-out
    threshold. Null texts and texts without letters are dropped. If no row has a ``lang``, there are
    no training labels and every text with a letter is kept. Duplicate rows get the same result.
    """
    return filter_by_language(repartition_small_table(docs), languages)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line windows and drop documents that become empty as a result.

    ``n_chars`` is recomputed for modified texts. Null, empty and duplicate rows pass through.
    """
    deduped_df = remove_repeated_lines(
        wrap_columns(repartition_small_table(docs), "doc_id", "text")
    )
    is_modified = col("n_removed_lines") > 0
    n_chars = when(is_modified, length("text")).otherwise(col("doc.n_chars"))
    filtered_df = deduped_df.filter(~is_modified | col("text").rlike(r"\S"))
    return unwrap_columns(filtered_df, text=col("text"), n_chars=n_chars)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the earliest document in each near-duplicate cluster and deduplicate identical rows.

    Texts that are null or have no words never match another text and are kept.
    """
    return drop_near_duplicates(repartition_small_table(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with the ``benchmark`` table.

    Null and empty texts are kept. Duplicate rows get the same result.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    flagged_df = find_contamination(
        wrap_columns(repartition_small_table(docs), "text"), benchmark_df
    )
    return unwrap_columns(flagged_df.filter(~col("contaminated")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows into sequences, with each source at most once per sequence.

    A text without tokens gets a null ``bin_id``. Each duplicate row is packed under its own
    ``copy_no``. Near duplicates were removed upstream, so the text hash serves as the cluster ID.
    """
    clustered_df = repartition_small_table(docs).select(
        "doc_id", "text", "source", xxhash64("text").alias("cluster")
    )
    return pack_documents(count_tokens(clustered_df, resolve_tokenizer_path(None)))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str,
    languages: Sequence[str] | None = None,
) -> dict[str, DataFrame]:
    """Run the pipeline, checkpoint each stage in ``output_dir`` and return results by stage name.

    A stage that already completed on the same input files is loaded from its checkpoint, so an
    interrupted run resumes and a new benchmark reruns only the last two stages. Code changes do not
    invalidate checkpoints: use a new directory. ``languages`` lists those to keep (default: all).
    """
    extra_inputs = {
        drop_contaminated: read_table(spark, sf_dir, "benchmark"),
        pack_sequences: spark.read.format("binaryFile").load(
            resolve_tokenizer_path(None)
        ),
    }
    docs = read_table(spark, sf_dir, "documents")
    results = {}
    for name, stage in STAGES:
        stage_kwargs = {"languages": languages} if stage is keep_known_languages else {}
        build_fn = partial(stage, spark, docs, sf_dir, **stage_kwargs)
        version = compute_version(docs, extra_inputs.get(stage), stage_kwargs)
        docs = results[name] = load_or_build_table(
            spark, build_fn, f"{output_dir}/{name}", version
        )
    return results


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's output row count."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder of <table>.parquet tables"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the stages' results"
    )
    parser.add_argument(
        "--languages", nargs="+", help="the languages to keep (default: all)"
    )
    options = parser.parse_args(argv)
    spark = build_session("crestcast corpus pipeline")
    results = run_with_checkpoints(
        spark, options.data, options.output, options.languages
    )
    for name, result_df in results.items():
        stage_dir = result_df.inputFiles()[0].rpartition("/")[0]
        print(f"{name}: {result_df.count()} rows in {stage_dir}")


if __name__ == "__main__":
    main()

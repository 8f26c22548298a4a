"""Queries that run each operator with production settings on the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_min,
    col,
    crc32,
    expr,
    format_string,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from crestcast.llm.articles import extract_articles
from crestcast.llm.conversations import (
    audit_conversations,
    repair_conversations,
    get_repaired_turns,
)
from crestcast.llm.decontamination import find_contamination
from crestcast.llm.frames import staged, text_or_empty
from crestcast.llm.language import fit_languages, identify_languages
from crestcast.llm.lines import remove_repeated_lines
from crestcast.llm.packing import pack_documents
from crestcast.llm.periodic import collapse_periodic_runs
from crestcast.llm.quality import apply_cutoffs, calibrate_cutoffs, measure_quality
from crestcast.llm.sharding import assign_shards, link_groups
from crestcast.llm.similarity import find_near_duplicates, label_near_duplicates
from crestcast.llm.substrings import remove_repeated_substrings
from crestcast.llm.tokens import count_tokens
from crestcast.llm.toxicity import fit_toxicity, score_toxicity
from crestcast.runtime import (
    INPUT_BYTES_PER_TASK,
    estimated_bytes,
    tune_shuffle_partitions,
)

TOKENIZER_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
TOXICITY_THRESHOLD = 0.7

_RUN_FIELDS = ("start", "length", "period")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from ``data_dir`` and tune shuffle partitions for its size."""
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    tune_shuffle_partitions(df)
    return df


def repartition_small_table(docs: DataFrame) -> DataFrame:
    """Repartition a small single-file table, which would otherwise be processed by one task."""
    if len(docs.inputFiles()) == 1 and estimated_bytes(docs) <= INPUT_BYTES_PER_TASK:
        return docs.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    return docs


def _read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return repartition_small_table(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text", *columns
    )


def is_held_out() -> Column:
    """Flag the third of ids that is held out from model training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def resolve_tokenizer_path(path: str | None) -> str:
    """Return ``path``, defaulting to the production tokenizer in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a tokenizer file, or set TOKENIZER_DIR")
    return (
        path
        or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{TOKENIZER_FILE}"
    )


def _text_byte_length() -> Column:
    return octet_length(text_or_empty()).cast("long")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all document chunks into 2,048-token sequences, keeping near-duplicates apart."""
    with_counts = count_tokens(
        _read_documents(spark, data_dir, "source"),
        resolve_tokenizer_path(tokenizer_path),
    )
    return pack_documents(
        label_near_duplicates(with_counts).withColumnRenamed("class_id", "cluster")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = _read_documents(spark, data_dir, "lang")
    predictions = identify_languages(docs, fit_languages(docs.filter(~is_held_out())))
    held_out = is_held_out().alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "bits_per_byte")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, flagging documents over the 4,096-token context limit."""
    with_counts = count_tokens(
        _read_documents(spark, data_dir), resolve_tokenizer_path(tokenizer_path)
    )
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return with_counts.select(
        "doc_id", _text_byte_length().alias("n_bytes"), "n_tokens", over_limit
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training split's labels."""
    docs = _read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    scored = score_toxicity(docs, fit_toxicity(docs, labels.filter(~is_held_out())))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and apply the cutoffs calibrated for its language."""
    measured = staged(
        measure_quality(_read_documents(spark, data_dir, "lang")).drop("text")
    )
    cutoffs = calibrate_cutoffs(measured, read_table(spark, data_dir, "labels"))
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = apply_cutoffs(measured, cutoffs)
    return evaluated.select("doc_id", *metric_columns, "base_failed", "kept", "level")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by row count, co-locating identical texts."""
    metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (_text_byte_length() + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        when(col("text").isNotNull(), xxhash64("text")).alias("text_hash"),
    )
    metadata = staged(metadata)
    sharded = assign_shards(
        metadata.drop("text_hash"), link_groups(metadata, "text_hash")
    )
    balance_policy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_policy, "shard", "slot", grown_shard
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen three-line windows from each document's text."""
    cleaned = remove_repeated_lines(_read_documents(spark, data_dir))
    n_spans = size("removed_lines").cast("long").alias("n_spans")
    return cleaned.select(
        "doc_id", "text", col("n_removed_lines").cast("long"), n_spans
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count at similarity threshold 0.8."""
    clustered = find_near_duplicates(_read_documents(spark, data_dir))
    return clustered.select("doc_id", "class_id", "n_links", "class_size")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on the removal of previously seen 100-byte substrings."""
    return remove_repeated_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        _text_byte_length().alias("n_bytes"),
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by 10-grams from benchmark items."""
    docs = _read_documents(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = extract_articles(
        repartition_small_table(read_table(spark, data_dir, "pages"))
    )
    return articles.select("page_id", "url", "text", "n_chars")


def conversation_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's errors and the minimum-cost edits that make roles alternate."""
    return audit_conversations(read_table(spark, data_dir, "conversations"))


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversation turns after applying the minimum-cost edits that make roles alternate."""
    return get_repaired_turns(
        repair_conversations(read_table(spark, data_dir, "conversations"))
    )


def describe_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's run count, longest run, and hashes of its runs and collapsed text.

    Ties for the longest run go to the earliest. Its four columns are null if there are no runs.
    """
    runs = col("runs")
    ranked = transform(
        runs, lambda run: struct((-run.length).alias("rank"), run.alias("run"))
    )
    lines = transform(
        runs, lambda run: format_string("%s,%s,%s\n", *(run[f] for f in _RUN_FIELDS))
    )
    with_runs = collapse_periodic_runs(docs.select("doc_id", "text"))
    return with_runs.withColumn("longest", array_min(ranked)["run"]).select(
        "doc_id",
        size(runs).cast("long").alias("n_runs"),
        *(col("longest")[field].alias(field) for field in _RUN_FIELDS),
        expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the word sequences that repeat four or more times in a row in each document."""
    return describe_periodic_runs(_read_documents(spark, data_dir))

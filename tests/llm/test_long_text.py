"""Tests for per-document operators on a single 50 MB document."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crestcast.llm.articles import extract_articles
from crestcast.llm.decontamination import find_contamination
from crestcast.llm.periodic import collapse_periodic_runs
from crestcast.llm.tokens import count_tokens
from tests.llm.support import collect_sorted, tokenizer_path

N_WORDS = 1_000_000


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    """Build a document of unique synthetic 50-byte words, ending in one word repeated 8 times."""
    text = " ".join([*(f"{'long' * 10}{i:09}" for i in range(N_WORDS)), *["end"] * 8])
    path = str(tmp_path_factory.mktemp("long") / "documents.parquet")
    pq.write_table(pa.table({"doc_id": [1], "text": [text]}), path)
    return spark.read.parquet(path)


def test_finds_periodic_run_at_end_of_text(docs):
    assert collect_sorted(collapse_periodic_runs(docs), "runs", "n_dropped") == [
        ([(N_WORDS, 8, 1)], 7)
    ]


def test_finds_benchmark_item_at_end_of_text(spark, docs):
    items = spark.createDataFrame([(1, "end end end")], "item_id long, text string")
    assert collect_sorted(find_contamination(docs, items), "hit_spans") == [
        ([(N_WORDS, N_WORDS + 8)],)
    ]


def test_character_and_token_counts_cover_full_text(docs):
    articles = extract_articles(docs.selectExpr("concat('<p>', text) AS html"))
    assert collect_sorted(articles, "n_chars") == [(50 * N_WORDS + 31,)]
    token_counts = count_tokens(
        docs, tokenizer_path("piece_bpe_32k.model"), sample_docs=0
    )
    assert token_counts.select("n_tokens").first()[0] % N_WORDS == 8

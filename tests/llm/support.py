"""Small test corpora and helpers. All text is synthetic."""

import hashlib
import os
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = {
    "xa": "th an er in on re nd ing ea sh wh ly".split(),
    "xb": "ou é eau ai que ment oi è tre ç eux ier".split(),
    "xc": "да ни ко ст ов ра ен ть ли по мы же".split(),
}

# Names that the operators use for their output and intermediate columns.
CONFLICTING_NAMES = (
    "doc doc_key result Score lang_pred n_tokens n_words kept level stratum cutoffs shard slot "
    "rank row_no draw band lines spans firsts window windows node root class_id n_links is_first "
    "count salt bounds cut bytes anchor found contaminated group cluster base_failed odd.name"
).split()


def tokenizer_path(filename: str) -> str:
    """Return the path to a public tokenizer file in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def sha256(data: bytes) -> str:
    """Return the SHA-256 hex digest in the same format as Spark."""
    return hashlib.sha256(data).hexdigest()


def generate_text(seed: object, n_words: int, lang: str = "xa") -> str:
    """Generate one line of synthetic words. Different seeds share no long substring."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def paragraphs(seed: object, n_lines: int, lang: str = "xa") -> str:
    """Generate ``n_lines`` lines of twenty synthetic words each."""
    return "\n".join(
        generate_text((seed, line_no), 20, lang) for line_no in range(n_lines)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows with optional trailing lang and source."""
    with_defaults = [(*row, *("xa", "web")[len(row) - 2 :]) for row in rows]
    with_lengths = [
        (*row, None if row[1] is None else len(row[1])) for row in with_defaults
    ]
    return spark.createDataFrame(with_lengths, DOCUMENT_SCHEMA)


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and huge texts, and duplicate rows and ids."""
    return [
        (1, paragraphs("first", 5), "xa", "web"),
        (2, paragraphs("first", 5), "xa", "books"),
        (3, None, "xa", "web"),
        (4, "", None, None),
        (5, " \n\t\n", "xb", "web"),
        (6, "12 345 !!!", "xb", None),
        (7, paragraphs("twice", 4, "xb"), "xb", "web"),
        (7, paragraphs("twice", 4, "xb"), "xb", "web"),
        (8, paragraphs("one of two", 4, "xc"), "xc", "web"),
        (8, paragraphs("two of two", 4, "xc"), None, "web"),
        (None, paragraphs("first", 5), "xa", "web"),
        (None, None, None, None),
        (-9, paragraphs("long", 9000), "xa", "books"),
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add a column for each of ``CONFLICTING_NAMES``, with its own name as the value."""
    return docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_NAMES))


def assert_columns_preserved(result_df: DataFrame, *overwritten: str) -> None:
    """Assert that each conflicting column appears once and is unchanged unless ``overwritten``."""
    names = [name.lower() for name in result_df.columns]
    assert len(names) == len(set(names))
    first_row = result_df.first().asDict()
    preserved = [name for name in CONFLICTING_NAMES if name.lower() not in overwritten]
    assert [first_row[name] for name in preserved] == preserved


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as plain tuples, ordered by ``sort_rows``."""
    return sort_rows(tuple(row) for row in df.select(*columns).collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows column by column, with nulls last."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])

"""Filter documents by language, using models trained only on the corpus's own labels.

Context trees compress their training data well, even when it is junk. The corpus is therefore split
into two folds, and each is scored by the model trained on the other. The held-out code lengths of a
language's own documents then give its expected bits per byte.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    least,
    lit,
    octet_length,
    pmod,
    try_divide,
    xxhash64,
)

from crestcast.llm.frames import staged, unwrap_columns, wrap_columns
from crestcast.llm.language import fit_languages, identify_languages
from crestcast.operators.quantiles import band_totals
from crestcast.operators.skew import join_summary
from crestcast.runtime import reduce_partitions

# The predicted language must be at least as likely as all others combined and compress the text.
MIN_SCORE = 0.5
MAX_BITS_PER_BYTE = 8.0

# A language's cutoff is this multiple of its 75th percentile of bits per byte.
CUTOFF_FACTOR = 1.75

# Per-document allowance above the cutoff, so a short document is not dropped for one unusual word.
SLACK_BITS = 256

# A language with fewer labelled rows in either fold is too small to hold out and trains on both.
MIN_HELD_OUT_DOCS = 50


def filter_by_language(
    docs: DataFrame, languages: Collection[str] | None = None
) -> DataFrame:
    """Keep documents whose full ``text`` is in one of ``languages`` (default: any trained one).

    Models are trained on ``lang``, which is then overwritten with the prediction. A document is
    dropped if the prediction has low confidence or its bits per byte are unusually high for its
    language.

    Null texts and texts with no letters are dropped. Rows with a null ``lang`` are scored as usual.
    If there is no usable training data and ``languages`` is None, every text with a letter is kept.
    Duplicate rows are kept or dropped together, and empty input produces no rows.
    """
    fold = pmod(xxhash64("doc_id"), 2)
    min_fold_sizes = docs.groupBy("lang").agg(
        least(count_if(fold == 0), count_if(fold == 1))
    )
    held_out_langs = [
        lang
        for lang, n_rows in reduce_partitions(min_fold_sizes).collect()
        if n_rows >= MIN_HELD_OUT_DOCS
    ]
    is_held_out = col("lang").isin(
        [lang for lang in held_out_langs if lang is not None]
    )
    models = [
        fit_languages(docs.filter((fold != fold_no) | ~is_held_out))
        for fold_no in (0, 1)
    ]
    if languages is None and not any(model.sizes for model in models):
        return docs.filter(col("text").rlike(r"\p{L}"))

    fold_dfs = (
        wrap_columns(docs.filter(fold == fold_no), "text", "lang") for fold_no in (0, 1)
    )
    scored = staged(
        DataFrame.union(*map(identify_languages, fold_dfs, models)).drop("text")
    )
    cutoffs = _compute_cutoffs(
        scored.filter(is_held_out & (col("lang") == col("lang_pred")))
    )
    cutoff = col("cutoff") + try_divide(lit(SLACK_BITS), octet_length("doc.text"))
    is_below_cutoff = col("bits_per_byte") < least(cutoff, lit(MAX_BITS_PER_BYTE))
    is_target_lang = (
        lit(True) if languages is None else col("lang_pred").isin(list(languages))
    )
    with_cutoffs = join_summary(scored, cutoffs, ["lang_pred"], "left")
    filtered = with_cutoffs.filter(
        is_target_lang & is_below_cutoff & (col("score") >= MIN_SCORE)
    )
    return unwrap_columns(filtered, lang=col("lang_pred"))


def _compute_cutoffs(held_out: DataFrame) -> DataFrame:
    """Compute each language's ``cutoff`` from a histogram of all its rows, with 0.3%-wide bins."""
    rates = held_out.select("lang_pred", col("bits_per_byte").alias("value")).dropna()
    histogram = band_totals(rates.withColumn("weight", lit(1)), ["lang_pred"])
    lower_bins = histogram.filter(col("weight_below") < col("total") * 0.75).groupBy(
        "lang_pred"
    )
    return reduce_partitions(
        lower_bins.agg((F.max("least") * CUTOFF_FACTOR).alias("cutoff"))
    )

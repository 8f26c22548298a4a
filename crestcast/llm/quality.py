"""Quality filters with cutoffs calibrated to bound the false rejection rate.

All cutoffs tighten together over a fixed sequence of levels, chosen independently of the labelled
data. Each level gets an exact binomial test on the labelled good documents, with the null hypothesis
that its false rejection rate exceeds the limit. Each stratum advances until a test fails. This
fixed-sequence testing needs no correction for the number of levels, and a Bonferroni correction is
applied across strata (Learn then Test; Angelopoulos et al., 2021). Uses only built-in Spark
functions.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    exp,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    log1p,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from crestcast.llm.frames import (
    let,
    text_or_empty,
    unwrap_columns,
    expand_struct,
    wrap_columns,
)
from crestcast.operators.relations import explode_literals
from crestcast.runtime import broadcast_if_small, materialize

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WORDS = 8
N_LEVELS = 20

_TERMS_PER_ARRAY = 4096


class Rule(NamedTuple):
    """Rejects a document whose ``part`` exceeds a cutoff times its ``whole``."""

    part: str
    whole: str
    most_lenient: float
    strictest: float

    def cutoff(self, level: Column) -> Column:
        """Return the cutoff, which decreases geometrically from level 0 to ``N_LEVELS - 1``."""
        return self.most_lenient * F.pow(
            self.strictest / self.most_lenient, level / (N_LEVELS - 1)
        )


RULES = {
    "max_symbols_per_word": Rule("n_symbols", "n_words", 2.0, 0.05),
    "max_duplicate_line_share": Rule("n_dup_lines", "n_lines", 0.9, 0.25),
    "max_repeated_word_share": Rule("n_repeat_words", "n_words", 0.3, 0.2),
    "max_capital_share": Rule("n_capitals", "word_chars", 0.95, 0.3),
    "max_chars_per_word": Rule("word_chars", "n_words", 30.0, 9.0),
    "max_words_per_char": Rule("n_words", "word_chars", 0.9, 1 / 3),
}


def measure_quality(docs: DataFrame) -> DataFrame:
    """Add the quality metrics used by the rules, computed from ``text`` without a shuffle.

    Words are split on ASCII whitespace. The metrics are ``n_words``; ``word_chars``, the code
    points in those words; ``n_capitals``; ``n_symbols``, the characters in ``#*$%&|<>``;
    ``n_lines``, the non-blank lines; ``n_dup_lines``, those that duplicate an earlier line; and
    ``n_repeat_words``, the words covered by any 8-gram that occurs more than once in the text.
    ``base_failed`` flags texts with fewer than 20 words or more than 30% repeated words.

    Null text is treated as empty: all its counts are 0 and it fails. Duplicate rows get identical
    metrics, and empty input returns no rows. Text is never truncated, and the intermediate arrays
    use a few hundred bytes of heap per word.
    """
    text = text_or_empty()
    normalized = regexp_replace(text, r"[\x09-\x0D]", " ")

    def build_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in metrics.items())
        )

    all_words = array_remove(split(normalized, " "), "")
    all_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    measured = expand_struct(
        docs,
        let(
            all_words,
            lambda words: let(all_lines, lambda lines: build_metrics(words, lines)),
        ),
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return measured.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Most texts have no duplicate n-gram hashes and skip the exact, sort-based comparison.
    """
    n_ngrams = size(words) - REPEAT_WORDS + 1
    starts = sequence(lit(1), n_ngrams)

    def hash_ngrams(hashes: Column) -> Column:
        return transform(
            starts, lambda start: xxhash64(F.slice(hashes, start, REPEAT_WORDS))
        )

    def get_ngram(start: Column) -> Column:
        ngram = array_join(F.slice(words, start, REPEAT_WORDS), " ")
        return struct(ngram.alias("words"), start.alias("start"))

    def find_repeat_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = get(ngrams, i - 1)
            next_ngram = get(ngrams, i + 1)
            return (ngram.words == prev_ngram.words) | (ngram.words == next_ngram.words)

        return sort_array(F.filter(ngrams, is_duplicate).start)

    def count_covered(repeat_starts: Column) -> Column:
        gaps = transform(
            repeat_starts, lambda start, i: start - get(repeat_starts, i - 1)
        )
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(REPEAT_WORDS))
        )

    ngram_hashes = let(transform(words, lambda word: xxhash64(word)), hash_ngrams)
    exact_count = let(
        let(sort_array(transform(starts, get_ngram)), find_repeat_starts), count_covered
    )
    all_distinct = size(array_distinct(ngram_hashes)) == n_ngrams
    return when(n_ngrams < 2, 0).when(all_distinct, 0).otherwise(exact_count)


def calibrate_cutoffs(
    measured: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.9,
) -> DataFrame:
    """Return the strictest certified cutoffs for each ``stratum`` column value, including null.

    With probability ``confidence``, simultaneously across all strata, the cutoffs reject at most a
    fraction ``max_false_rejection`` of the good documents that pass the base rules. This assumes
    the labelled documents are a random sample of their stratum.

    ``labels`` has ``doc_id`` and ``quality`` columns. A document is good if all its non-null labels
    are 1. It is counted once per stratum, and as rejected if any of its rows is rejected. Strata
    with too few good documents to certify any level are omitted. The others get ``n_good``, the
    selected ``level``, its ``n_rejected`` and ``p_value``, and one cutoff column per rule.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError(
            "max_false_rejection and confidence must lie strictly between 0 and 1"
        )
    min_labels = (
        labels.dropna(subset=["doc_id"])
        .groupBy("doc_id")
        .agg(F.min("quality").alias("least"))
    )
    levels = sequence(lit(0), lit(N_LEVELS - 1))
    n_passed = size(
        F.filter(
            levels,
            lambda level: ~_violates_any_rule(col("doc"), _cutoffs_for_level(level)),
        )
    )
    good_docs = (
        wrap_columns(
            measured.filter(~col("base_failed")),
            "doc_id",
            col(stratum).alias("stratum"),
        )
        .groupBy("doc_id", "stratum")
        .agg(F.min(n_passed).alias("n_passed"))
        .join(min_labels.filter(col("least") == 1), "doc_id", "left_semi")
    )
    pass_counts = (
        good_docs.groupBy("stratum", "n_passed")
        .count()
        .withColumn("level", explode_literals(range(N_LEVELS)))
    )
    rejected_count = when(col("n_passed") <= col("level"), col("count")).otherwise(0)
    level_stats = materialize(
        pass_counts.groupBy("stratum", "level").agg(
            F.sum("count").alias("n_good"), F.sum(rejected_count).alias("n_rejected")
        )
    )

    n_strata = max(level_stats.count() // N_LEVELS, 1)
    p_value = binomial_cdf(col("n_rejected"), col("n_good"), max_false_rejection)
    # Rejection counts never decrease with the level, so no level passes after the first failure.
    significance = (1 - confidence) / n_strata
    passing_levels = level_stats.withColumn("p_value", p_value).filter(
        col("p_value") <= significance
    )
    strictest = F.max(struct("level", "n_good", "n_rejected", "p_value")).alias(
        "strictest"
    )
    selected = (
        passing_levels.groupBy("stratum")
        .agg(strictest)
        .select("stratum", "strictest.*")
    )
    return selected.withColumns(
        {name: rule.cutoff(col("level")) for name, rule in RULES.items()}
    )


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """Return the exact probability of at most ``k`` successes in ``n`` trials.

    Terms are summed in log space.
    """
    log_odds = log(lit(p / (1 - p)))

    def add_term(acc: Column, i: Column) -> Column:
        term = acc.term + log((n - i + 1) / i) + log_odds
        total = greatest(acc.total, term) + log1p(exp(-F.abs(acc.total - term)))
        return struct(term.alias("term"), total.alias("total"))

    def add_batch(acc: Column, batch_start: Column) -> Column:
        batch_end = least(batch_start + _TERMS_PER_ARRAY - 1, k)
        return aggregate(sequence(batch_start, batch_end), acc, add_term)

    log_p0 = n * log1p(lit(-p))
    batch_starts = when(k > 0, sequence(lit(1), k, lit(_TERMS_PER_ARRAY))).otherwise(
        array()
    )
    log_sum = aggregate(
        batch_starts, struct(log_p0.alias("term"), log_p0.alias("total")), add_batch
    )
    return least(exp(log_sum.total), lit(1.0))


def apply_cutoffs(
    measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Add the ``kept`` flag and the ``level`` applied. A metric equal to its cutoff passes.

    Documents in a stratum without cutoffs get a null level and are subject only to the base rules.
    """
    cutoff_struct = struct(*RULES).alias("cutoffs")
    lookup = broadcast_if_small(
        cutoffs.select(col("stratum").alias("judged"), "level", cutoff_struct)
    )
    rows = wrap_columns(measured, col(stratum).alias("stratum"))
    rows = rows.join(lookup, col("stratum").eqNullSafe(col("judged")), "left")
    is_rejected = coalesce(_violates_any_rule(col("doc"), col("cutoffs")), lit(False))
    return unwrap_columns(
        rows, kept=~col("doc.base_failed") & ~is_rejected, level=col("level")
    )


def _cutoffs_for_level(level: Column) -> Column:
    return struct(*(rule.cutoff(level).alias(name) for name, rule in RULES.items()))


def _violates_any_rule(metrics: Column, cutoffs: Column) -> Column:
    violations = (
        metrics[rule.part] > cutoffs[name] * metrics[rule.whole]
        for name, rule in RULES.items()
    )
    return greatest(*violations)

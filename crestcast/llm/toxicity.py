"""Toxicity classifier with identity-term bias mitigation.

Toxic text often mentions a group, so a naive classifier learns to flag the identity term itself.
Each labelled sentence containing such a term is paired with copies that mention other groups, and
the squared logit difference is penalised (counterfactual logit pairing; Garg et al., 2019). The
classifier is a logistic regression on length-normalised word and prefix frequencies.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, log, size, when, xxhash64

from crestcast.llm.frames import (
    cache_per_worker,
    apply_text_udf,
    staged,
    text_or_empty,
    expand_struct,
)
from crestcast.llm.texts import (
    chunk_bounds,
    find_words,
    hash_spans,
    lower_case,
    mix64,
    concat_ranges,
    make_separator_table,
)
from crestcast.runtime import (
    configured,
    reduce_partitions,
    materialize_with_metrics,
    get_parallelism,
)

# Identity terms in English, French, German and Spanish. Terms in the same tuple are
# interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("gay", "lesbian", "bisexual", "straight", "heterosexual", "queer", "transgender"),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "arab",
        "hispanic",
        "latino",
        "indigenous",
    ),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "russian",
        "nigerian",
        "german",
        "french",
    ),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "nonbinary"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
    ("chrétien", "musulman", "juif", "hindou", "bouddhiste", "athée"),
    ("chrétiens", "musulmans", "juifs", "hindous", "bouddhistes", "athées"),
    ("homosexuels", "lesbiennes", "hétérosexuels", "transgenres"),
    ("noirs", "blancs", "asiatiques", "africains", "européens", "arabes"),
    ("femmes", "hommes", "filles", "garçons"),
    ("immigrés", "réfugiés", "étrangers", "citoyens"),
    (
        "christlich",
        "muslimisch",
        "jüdisch",
        "hinduistisch",
        "buddhistisch",
        "atheistisch",
    ),
    ("christen", "muslime", "juden", "buddhisten", "katholiken", "atheisten"),
    ("schwule", "lesben", "bisexuelle", "heterosexuelle"),
    ("schwarze", "weiße", "asiaten", "afrikaner", "europäer", "araber"),
    ("frauen", "männer", "mädchen", "jungen"),
    ("einwanderer", "flüchtlinge", "ausländer", "bürger"),
    ("cristiano", "musulmán", "judío", "hindú", "budista", "ateo"),
    ("cristianos", "musulmanes", "judíos", "hindúes", "budistas", "ateos"),
    ("homosexuales", "lesbianas", "bisexuales", "heterosexuales"),
    ("negros", "blancos", "asiáticos", "africanos", "europeos", "árabes"),
    ("mujeres", "hombres", "niñas", "niños"),
    ("inmigrantes", "refugiados", "extranjeros", "ciudadanos"),
)

_WORD_BYTES = make_separator_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
_SENTENCE_END = re.compile(rb"[.!?\n]")
_STEM_BYTES = range(3, 9)

# A feature's value is sqrt(count per 200 words). Padding the word count smooths it for short texts.
_DENSITY_WORDS, _PADDING_WORDS = 200, 50

# Critical value of the likelihood-ratio test (G-test) for feature selection, at p = 0.001.
_LEAST_EVIDENCE = 10.83

_WEIGHT_DECAY, _BIAS_DECAY = 0.1, 0.001
_MOST_NEWTON_STEPS, _INNER_STEPS = 200, 100

# Stop when a Newton step's predicted improvement is below this fraction of the loss.
_RELATIVE_GAIN = 1e-13

# Matrices with up to this many entries are collected. Larger ones are aggregated on the executors.
COLLECTED_ENTRIES = 1 << 22
_COMPRESSED_BATCHES = {"spark.sql.execution.arrow.compression.codec": "zstd"}


class _SparseMatrix(NamedTuple):
    """Sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted classifier: the selected feature hashes, their weights and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _sigmoid(_encode(texts, self.features).times(self.weights) + self.bias)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class _FeatureCounts(NamedTuple):
    """Document-term counts, with one row per text and one column per entry in ``features``."""

    uses: _SparseMatrix
    features: np.ndarray
    n_words: np.ndarray


def _count_features(
    texts: Sequence[bytes], vocabulary: np.ndarray | None = None
) -> _FeatureCounts:
    """Count features in ``vocabulary`` (all if None), extracting them once per distinct word."""
    words = find_words([lower_case(text) for text in texts], _WORD_BYTES)
    encoded = pa.array(
        hash_spans(words.data, words.starts, words.ends)
    ).dictionary_encode()
    token_word_ids = encoded.indices.to_numpy()
    unique_idx = np.empty(len(encoded.dictionary), np.int64)
    unique_idx[token_word_ids] = np.arange(len(token_word_ids))
    starts = words.starts[unique_idx]
    lengths = (words.ends - words.starts)[unique_idx]

    word_ids = [np.arange(len(unique_idx))]
    hashes = [mix64(encoded.dictionary.to_numpy())]
    for n_bytes in _STEM_BYTES:
        word_ids.append(np.flatnonzero(lengths >= n_bytes))
        hashes.append(
            hash_spans(words.data, starts[word_ids[-1]], starts[word_ids[-1]] + n_bytes)
        )
    word_ids = np.concatenate(word_ids)
    hashes = pa.array(np.concatenate(hashes).view(np.int64))
    features = hashes.unique().to_numpy() if vocabulary is None else vocabulary
    columns = pc.index_in(hashes, pa.array(features)).fill_null(-1).to_numpy()
    word_ids = word_ids[columns >= 0]
    columns = columns[columns >= 0]

    features_per_word = np.bincount(word_ids, minlength=len(unique_idx))
    n_words = np.diff(words.first)
    matched_tokens = np.flatnonzero(features_per_word[token_word_ids])
    features_per_token = features_per_word[token_word_ids[matched_tokens]]
    feature_offsets = (np.cumsum(features_per_word) - features_per_word)[
        token_word_ids[matched_tokens]
    ]
    rows = np.repeat(
        np.searchsorted(words.first, matched_tokens, "right") - 1, features_per_token
    )
    columns = columns[np.argsort(word_ids)][
        concat_ranges(feature_offsets, features_per_token)
    ]
    cells, counts = np.unique(rows << 32 | columns, return_counts=True)
    shape = len(texts), len(features)
    return _FeatureCounts(
        _SparseMatrix(cells >> 32, cells & 0xFFFFFFFF, counts, shape), features, n_words
    )


def _encode(texts: Sequence[bytes], features: np.ndarray) -> _SparseMatrix:
    counts, _, n_words = _count_features(texts, features)
    density = counts.values * _DENSITY_WORDS / (n_words[counts.rows] + _PADDING_WORDS)
    return counts._replace(values=np.sqrt(density))


def generate_counterfactuals(
    text: bytes, term_groups: dict[bytes, Sequence[bytes]]
) -> list[tuple[bytes, bytes]]:
    """Return (original, counterfactual) pairs from the sentences that contain identity terms.

    ``term_groups`` maps each identity term to its interchangeable terms. Every alternative is used.
    """
    words = []
    for sentence in _SENTENCE_END.split(lower_case(text)):
        if not term_groups.keys().isdisjoint(
            sentence_words := sentence.translate(_WORD_BYTES).split()
        ):
            words += sentence_words

    def swap_term(word: bytes, variant: int) -> bytes:
        alternatives = [term for term in term_groups.get(word, ()) if term != word]
        return alternatives[variant % len(alternatives)] if alternatives else word

    variants = range(
        max((len(term_groups.get(word, ())) - 1 for word in words), default=0)
    )
    return [
        (b" ".join(words), b" ".join(swap_term(word, variant) for word in words))
        for variant in variants
    ]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing_weight: float = 1.0,
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Train on the full ``text`` of documents with a ``toxic`` value of 0 or 1 in ``labels``.

    ``pairing_weight`` weights the squared logit difference from swapping single-word
    ``identity_terms``, relative to one example's log loss. At most ``max_examples`` labelled ids
    are sampled by hash. There is no cap on features: all that are significantly associated with
    the label are kept. Raises an error if the optimiser does not converge.

    Null ids and labels are ignored, and null text is treated as empty. Examples are deduplicated by
    id (keeping the text that sorts first) and then by text, and are toxic if any duplicate is. With
    no examples every score is 0.5; with a single class, every text is assigned to that class.
    """
    examples = staged(_sample_examples(docs, labels, max_examples))
    features = _select_features(examples)
    encoded_terms = [
        [term.lower().encode() for term in terms] for terms in identity_terms
    ]
    term_groups = {term: terms for terms in encoded_terms for term in terms}

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, is_toxic in _iter_chunks(batches):
            yield _to_record_batch(_encode(texts, features), is_toxic)
            if pairs := [
                pair
                for text in texts
                for pair in generate_counterfactuals(text, term_groups)
            ]:
                original, counterfactual = (
                    _encode(side, features) for side in zip(*pairs)
                )
                yield _to_record_batch(
                    _subtract_sparse(original, counterfactual), [None] * len(pairs)
                )

    schema = "toxic boolean, columns array<int>, values array<float>"
    aggregator = _make_aggregator(
        examples.mapInArrow(encode_batches, schema), len(features), pairing_weight
    )
    weights = _minimize_objective(aggregator, len(features))
    return ToxicityModel(features, weights[:-1], float(weights[-1]))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = broadcast(
        doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    return (
        docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .groupBy("text")
        .agg((F.max("toxic") > 0).alias("toxic"))
        .repartition(get_parallelism(docs.sparkSession), xxhash64("text"))
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[bytes], np.ndarray]]:
    for batch in batches:
        for start, end in chunk_bounds(pc.binary_length(batch["text"]).to_numpy()):
            yield batch["text"][start:end].to_pylist(), batch["toxic"][
                start:end
            ].to_numpy(False)


def _select_features(examples: DataFrame) -> np.ndarray:
    """Select features whose presence is significantly associated with the label (G-test)."""

    def count_docs_by_label(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for texts, is_toxic in _iter_chunks(batches):
            counts, features, _ = _count_features(texts)
            presence = counts._replace(values=1)
            n_toxic = presence.transposed_times(is_toxic).astype(int)
            n_clean = presence.transposed_times(~is_toxic).astype(int)
            yield pa.record_batch(
                {"feature": features, "n_toxic": n_toxic, "n_clean": n_clean}
            )

    def log_likelihood(*counts: Column) -> Column:
        return sum(when(n > 0, n * log(n / sum(counts))).otherwise(0) for n in counts)

    class_counts = dict(examples.groupBy("toxic").count().collect())
    total_toxic = lit(class_counts.get(True, 0))
    total_clean = lit(class_counts.get(False, 0))
    toxic, clean = F.sum("n_toxic"), F.sum("n_clean")
    split_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        total_toxic - toxic, total_clean - clean
    )
    g_statistic = (
        2 * (split_log_likelihood - log_likelihood(total_toxic, total_clean))
    ).alias("evidence")
    doc_counts = examples.mapInArrow(
        count_docs_by_label, "feature long, n_toxic long, n_clean long"
    )
    selected = (
        doc_counts.groupBy("feature")
        .agg(g_statistic)
        .filter(col("evidence") > _LEAST_EVIDENCE)
    )
    return np.sort(
        reduce_partitions(selected).select("feature").toArrow()["feature"].to_numpy()
    )


def _subtract_sparse(left: _SparseMatrix, right: _SparseMatrix) -> _SparseMatrix:
    all_cells = np.r_[left.rows << 32 | left.columns, right.rows << 32 | right.columns]
    cells, inverse_idx = np.unique(all_cells, return_inverse=True)
    values = np.bincount(inverse_idx, np.r_[left.values, -right.values])
    cells = cells[values != 0]
    values = values[values != 0]
    return _SparseMatrix(cells >> 32, cells & 0xFFFFFFFF, values, left.shape)


def _to_record_batch(
    matrix: _SparseMatrix, is_toxic: Sequence[bool | None]
) -> pa.RecordBatch:
    offsets = np.searchsorted(matrix.rows, np.arange(matrix.shape[0] + 1))
    return pa.record_batch(
        {
            "toxic": pa.array(is_toxic, pa.bool_()),
            "columns": pa.ListArray.from_arrays(
                offsets, matrix.columns.astype(np.int32)
            ),
            "values": pa.ListArray.from_arrays(
                offsets, matrix.values.astype(np.float32)
            ),
        }
    )


def _to_sparse_matrix(table: pa.Table, n_features: int) -> _SparseMatrix:
    """Convert ``table`` to a sparse matrix with an empty last column for the bias."""
    rows = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["columns"]).to_numpy()
    )
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    return _SparseMatrix(rows, columns, values, (len(table), n_features + 1))


class _Objective:
    """Log loss plus pairing penalty for a batch of encoded rows. The last weight is the bias."""

    def __init__(self, rows: pa.Table, n_features: int, pairing_weight: float):
        labelled = rows.filter(rows["toxic"].is_valid())
        pairs = rows.filter(rows["toxic"].is_null())
        self.examples = _to_sparse_matrix(labelled, n_features)
        self.changes = _to_sparse_matrix(pairs, n_features)
        self.labels = labelled["toxic"].to_numpy().astype(float)
        self.pairing_weight = pairing_weight

    def loss_and_slope(self, weights: np.ndarray) -> np.ndarray:
        """Return a vector containing the loss followed by its gradient."""
        logits = self._logits(weights)
        pairing_gradient = self._pairing_slope(weights)
        loss = (
            np.logaddexp(0, (1 - 2 * self.labels) * logits).sum()
            + weights @ pairing_gradient / 2
        )
        return np.r_[
            loss, self._pulled_back(_sigmoid(logits) - self.labels) + pairing_gradient
        ]

    def curvature(self, weights: np.ndarray, direction: np.ndarray) -> np.ndarray:
        """Return the Hessian-vector product with ``direction``."""
        scores = _sigmoid(self._logits(weights))
        log_loss_hvp = self._pulled_back(
            scores * (1 - scores) * self._logits(direction)
        )
        return log_loss_hvp + self._pairing_slope(direction)

    def _logits(self, weights: np.ndarray) -> np.ndarray:
        return self.examples.times(weights) + weights[-1]

    def _pulled_back(self, residuals: np.ndarray) -> np.ndarray:
        return np.r_[self.examples.transposed_times(residuals)[:-1], residuals.sum()]

    def _pairing_slope(self, weights: np.ndarray) -> np.ndarray:
        return (
            2
            * self.pairing_weight
            * self.changes.transposed_times(self.changes.times(weights))
        )


# Applies a function to each batch's objective and sums the resulting vectors.
_Aggregator = Callable[[Callable[[_Objective], np.ndarray]], np.ndarray]


def _make_aggregator(
    encoded: DataFrame, n_features: int, pairing_weight: float
) -> _Aggregator:
    """Return a driver-side aggregator for small inputs, or an equivalent distributed one."""
    make_objective = partial(
        _Objective, n_features=n_features, pairing_weight=pairing_weight
    )
    materialized, metrics = materialize_with_metrics(
        encoded, n_entries=F.sum(size("columns"))
    )
    if (metrics["n_entries"] or 0) <= COLLECTED_ENTRIES:
        with configured(materialized.sparkSession, _COMPRESSED_BATCHES):
            full_objective = make_objective(reduce_partitions(materialized).toArrow())
        return lambda compute_vector: compute_vector(full_objective)

    def aggregate(compute_vector: Callable[[_Objective], np.ndarray]) -> np.ndarray:
        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vector = compute_vector(make_objective(pa.table(batch)))
                yield pa.record_batch({"cell": np.arange(len(vector)), "value": vector})

        sums = (
            materialized.mapInArrow(compute_partial_sums, "cell long, value double")
            .groupBy("cell")
            .sum("value")
        )
        return sums.toArrow().sort_by("cell")[1].to_numpy()

    return aggregate


def _minimize_objective(total: _Aggregator, n_features: int) -> np.ndarray:
    """Minimise the L2-regularised objective over all rows using Newton's method."""
    decay = np.r_[np.full(n_features, _WEIGHT_DECAY), _BIAS_DECAY]

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        sums = total(lambda rows: rows.loss_and_slope(weights))
        return sums[0] + weights @ (decay * weights) / 2, sums[1:] + decay * weights

    def apply_hessian(weights: np.ndarray, direction: np.ndarray) -> np.ndarray:
        return (
            total(lambda rows: rows.curvature(weights, direction)) + decay * direction
        )

    weights = np.zeros(n_features + 1)
    loss, gradient = compute_loss_and_gradient(weights)
    for _ in range(_MOST_NEWTON_STEPS):
        step = _conjugate_gradient(partial(apply_hessian, weights), gradient)
        if step @ gradient <= _RELATIVE_GAIN * max(loss, 1):
            return weights - step
        while (candidate := compute_loss_and_gradient(weights - step))[0] > loss:
            step /= 2
        weights, (loss, gradient) = weights - step, candidate
    raise ArithmeticError(
        f"the classifier did not converge in {_MOST_NEWTON_STEPS} steps"
    )


def _conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve ``matvec(x) = rhs`` for a positive definite linear operator."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(_INNER_STEPS):
        squared_norm = residual @ residual
        if squared_norm <= 1e-4 * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = squared_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / squared_norm * direction
    return solution


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is toxic, without a shuffle.

    Null or empty text is scored as having no matching features. Duplicate rows get the same score,
    and empty input returns no rows. Texts are never truncated and need about 15 times their size
    in memory.
    """
    get_model = cache_per_worker(docs.sparkSession, lambda: model)
    return expand_struct(
        docs, apply_text_udf(lambda texts: [get_model().scores(texts)], "score double")
    )

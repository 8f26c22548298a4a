"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in its longest
known context; if it was never observed there, an escape backs off to the next shorter context
(escape method C with full exclusion; Moffat, 1990). Counts are frozen after training, so a text's
code length is an exact sum over its bytes. The predicted language has the shortest code length.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    lit,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from crestcast.llm.frames import (
    cache_per_worker,
    apply_text_udf,
    staged,
    stage_narrow_table,
    text_key,
    unwrap_columns,
    wrap_columns,
)
from crestcast.llm.texts import (
    Block,
    iter_blocks,
    sliding_uint64,
    find_sorted,
    lower_case,
    make_separator_table,
)
from crestcast.operators.skew import join_summary
from crestcast.runtime import reduce_partitions

UNDETERMINED = "und"

_ONLY_LETTERS = make_separator_table(
    bytes(byte for byte in range(128) if not chr(byte).isalpha())
)

# A node key packs its bytes as a big-endian integer, with a leading 1 bit that marks the length.
_ROOT = 1
_MAX_ORDER = 6

# Maximum nodes per broadcast: 16 MB serialized, and about three times that in worker memory.
MAX_NODES_PER_WORKER = 1_000_000
_HASH_MULTIPLIER = 40_503


class ContextTree:
    """One language's frozen counts, stored as the cost in bits of each byte and each escape."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        sort_idx = np.argsort(keys)
        self.keys = keys[sort_idx]
        counts = counts[sort_idx]
        self.contexts, context_idx, escapes = np.unique(
            self.keys >> 8, return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_idx, counts) + escapes
        self.byte_bits = np.log2(totals[context_idx] / counts)
        self.escape_bits = np.log2(totals / escapes)
        self.unseen_bits = np.log2(max(256 - escapes[0], 1))

        # Full exclusion: an escape rules out this context's bytes, so the shorter one omits them.
        is_non_root = self.keys >> 8 != _ROOT
        backoff_counts = counts[
            np.searchsorted(self.keys, _drop_oldest_byte(self.keys[is_non_root]))
        ]
        excluded = np.bincount(
            context_idx[is_non_root], backoff_counts, len(self.contexts)
        )[1:]
        backoff_totals = totals[
            np.searchsorted(self.contexts, _drop_oldest_byte(self.contexts[1:]))
        ]
        self.escape_bits[1:] += np.log2(1 - excluded / backoff_totals)

    def code_lengths(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the bits needed for each n-gram's last byte, given its ``order`` context bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length in range(order + 1, 0, -1):
            marker = 1 << 8 * length
            keys = ngrams[pending] & (marker - 1) | marker
            is_coded, match_idx = find_sorted(self.keys, keys)
            bits[pending[is_coded]] += self.byte_bits[match_idx]
            pending = pending[~is_coded]
            is_escaped, match_idx = find_sorted(self.contexts, keys[~is_coded] >> 8)
            bits[pending[is_escaped]] += self.escape_bits[match_idx]
        bits[pending] += self.unseen_bits
        return bits


def _drop_oldest_byte(keys: np.ndarray) -> np.ndarray:
    markers = 1 << 8 * np.arange(_MAX_ORDER + 2)
    marker = markers[np.searchsorted(markers, keys, "right") - 2]
    return keys & (marker - 1) | marker


class Part(NamedTuple):
    """One of ``n_parts`` shards of a language's tree, hashed on the last two context bytes.

    All contexts of a byte share a suffix, so a single shard can encode it. The few contexts shorter
    than two bytes are replicated to every shard.
    """

    lang: str
    number: int
    n_parts: int

    def codes(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a mask of the n-grams assigned to this shard."""
        return (
            ngrams >> 8 & 0xFFFF
        ) * _HASH_MULTIPLIER // 256 % self.n_parts == self.number

    def holds_node(self) -> Column:
        """Return a predicate for the rows of ``LanguageModel.nodes`` that belong to this shard."""
        suffix = shiftright("key", 8).bitwiseAND(0xFFFF)
        is_in_shard = (
            shiftright(suffix * _HASH_MULTIPLIER, 8) % self.n_parts == self.number
        )
        return (col("lang") == self.lang) & (is_in_shard | (col("key") < _ROOT << 24))


@dataclass(frozen=True)
class PackedTrees:
    """The model shards held by a worker, each as a two-row array of node keys and counts."""

    order: int
    nodes: dict[Part, np.ndarray]

    @cached_property
    def trees(self) -> dict[Part, ContextTree]:
        """The context trees, built lazily on the worker so that only the counts are broadcast."""
        return {
            shard: ContextTree(*shard_nodes)
            for shard, shard_nodes in self.nodes.items()
        }

    def code_lengths(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's code length in bits per shard, and its number of encoded bytes."""
        bits = np.zeros((len(texts), len(self.trees)))
        n_coded = np.zeros(len(texts))
        for block, ngrams in _iter_ngrams(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            distinct = encoded.dictionary.to_numpy()
            ngram_ids = encoded.indices.to_numpy()
            sort_idx = np.argsort(distinct)
            costs = np.zeros((len(distinct), len(self.trees)))
            for column, (shard, tree) in enumerate(self.trees.items()):
                shard_rows = sort_idx[shard.codes(distinct[sort_idx])]
                costs[shard_rows, column] = tree.code_lengths(
                    distinct[shard_rows], self.order
                )
            sizes = np.diff(block.bounds) - self.order
            for text_no, segment in zip(
                block.text_no, np.split(ngram_ids, np.cumsum(sizes[:-1]))
            ):
                bits[text_no] += _sum_rows(costs, segment)
                n_coded[text_no] += len(segment)
        return bits, n_coded


@dataclass(frozen=True)
class LanguageModel:
    """A materialized table of nodes (``lang``, ``key``, ``n``) and the node count per language."""

    order: int
    nodes: DataFrame
    sizes: dict[str, int]

    def portions(self, worker_nodes: int = MAX_NODES_PER_WORKER) -> list[list[Part]]:
        """Split the model into groups of shards, each with at most about ``worker_nodes`` nodes."""
        shard_groups = [[]]
        remaining_capacity = worker_nodes
        for lang, size in self.sizes.items():
            n_shards = math.ceil(size / worker_nodes)
            for shard_no in range(n_shards):
                if size / n_shards > remaining_capacity:
                    shard_groups.append([])
                    remaining_capacity = worker_nodes
                shard_groups[-1].append(Part(lang, shard_no, n_shards))
                remaining_capacity -= size / n_shards
        return shard_groups

    def fetch(self, shards: Sequence[Part]) -> PackedTrees:
        """Pack a group of shards on the executors and collect it to the driver.

        The group must contain at most one shard per language.
        """
        predicates = array(lit(False), *(shard.holds_node() for shard in shards))
        selected_nodes = self.nodes.filter(array_max(predicates))
        chunks_by_lang = defaultdict(list)
        for lang, pairs in selected_nodes.mapInArrow(
            _pack_nodes, "lang string, pairs binary"
        ).collect():
            chunks_by_lang[lang].append(np.frombuffer(pairs, "<i8").reshape(2, -1))
        return PackedTrees(
            self.order,
            {shard: np.hstack(chunks_by_lang[shard.lang]) for shard in shards},
        )


def _sum_rows(
    table: np.ndarray, rows: np.ndarray, chunk_size: int = 8192
) -> np.ndarray:
    chunks = (
        table.take(rows[start : start + chunk_size], 0)
        for start in range(0, len(rows), chunk_size)
    )
    return sum(np.einsum("ij->j", chunk) for chunk in chunks)


def normalize_text(text: bytes, order: int) -> bytes:
    """Lowercase the text and collapse each run of ASCII non-letters into one space.

    Digits and markup carry no language signal. The result is left-padded with ``order`` spaces so
    that the first byte has a full context.
    """
    return b" " * order + b" ".join(
        [*lower_case(text).translate(_ONLY_LETTERS).split(), b""]
    )


def _iter_ngrams(
    texts: Sequence[bytes], order: int
) -> Iterator[tuple[Block, np.ndarray]]:
    """Yield each block with its n-grams (context plus encoded byte) as big-endian integers."""
    for block in iter_blocks(
        [normalize_text(text, order) for text in texts], order + 1
    ):
        ngrams = sliding_uint64(block.data, ">")[:-1] >> 8 * (7 - order)
        cross_boundary_idx = (block.bounds[1:, None] - np.arange(1, order + 1)).ravel()
        yield block, np.delete(ngrams, cross_boundary_idx).view(np.int64)


def fit_languages(docs: DataFrame, order: int = 4) -> LanguageModel:
    """Train a model per ``lang`` by counting contexts of up to ``order`` bytes in ``text``.

    Rows with a null ``lang`` or no words are ignored, and duplicate rows are counted each time.
    Empty input produces a model with no languages.

    Texts are not truncated, and only their counts are shuffled. No context is pruned, so a
    language's code lengths depend only on its own texts.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {_MAX_ORDER}")
    labelled = docs.select(
        col("lang").cast("string"), col("text").cast("binary")
    ).dropna()
    partial_counts = labelled.mapInArrow(
        partial(_count_ngrams, order=order), "lang string, gram long, n long"
    )
    ngram_counts = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))

    markers = [1 << 8 * length for length in range(1, order + 2)]
    suffixes = array(
        *(col("gram").bitwiseAND(marker - 1) + marker for marker in markers)
    )
    nodes = ngram_counts.select("lang", explode(suffixes).alias("key"), "n")
    nodes = stage_narrow_table(nodes.groupBy("lang", "key").agg(F.sum("n").alias("n")))
    sizes = reduce_partitions(nodes.groupBy("lang").count()).collect()
    return LanguageModel(order, nodes, dict(sorted(sizes)))


def _pack_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, nodes in _split_by_language(batches):
        pairs = np.array([nodes["key"].to_numpy(), nodes["n"].to_numpy()], "<i8")
        yield pa.record_batch({"lang": [lang], "pairs": [pairs.tobytes()]})


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for lang in batch["lang"].unique():
            yield lang.as_py(), batch.filter(pc.equal(batch["lang"], lang))


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for lang, rows in _split_by_language(batches):
        for _, ngrams in _iter_ngrams(rows["text"].to_pylist(), order):
            distinct, counts = np.unique(ngrams, return_counts=True)
            columns = {
                "lang": pa.repeat(lang, len(counts)),
                "gram": distinct,
                "n": counts,
            }
            yield pa.record_batch(columns)


def identify_languages(
    docs: DataFrame, model: LanguageModel, worker_nodes: int = MAX_NODES_PER_WORKER
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte``, computed from the untruncated ``text``.

    ``score`` is the predicted language's posterior probability under a uniform prior over the
    trained languages. It approaches 1 for any long text, so use ``bits_per_byte`` to detect unseen
    languages. Ties go to the first language by name. Duplicate rows get the same result, and empty
    input produces no rows.

    Null texts, texts with no letters, and all texts under a model with no languages get ``und``,
    a score of 0 and a null ``bits_per_byte``.

    A model with up to ``worker_nodes`` nodes is applied in one pass with no shuffle. A larger model
    produces the same code lengths in one pass per shard group; only the partial sums are
    materialized and joined back.
    """
    langs = list(model.sizes)
    shard_groups = model.portions(worker_nodes)
    df = wrap_columns(docs, "text")
    if len(shard_groups) == 1:
        df = df.withColumn(
            "code", _compute_code_lengths(docs, model.fetch(shard_groups[0]))
        )
    else:
        code_lengths = _sum_partial_code_lengths(docs, model, shard_groups)
        df = join_summary(df.select("*", text_key()), code_lengths, ["text_key"])

    bits = col("code.bits")
    min_bits = col("shortest")
    has_letter = col("text").rlike(r"\p{L}")
    df = df.withColumn("shortest", when(has_letter, array_min(bits)))
    best_lang = get(lit(langs), array_position(bits, min_bits).cast("int") - 1)
    normalizer = aggregate(
        bits, lit(0.0), lambda acc, x: acc + F.pow(2.0, min_bits - x)
    )
    return unwrap_columns(
        df,
        lang_pred=coalesce(best_lang, lit(UNDETERMINED)),
        score=coalesce(try_divide(lit(1.0), normalizer), lit(0.0)),
        bits_per_byte=try_divide(min_bits, col("code.n_coded")),
    )


def _compute_code_lengths(docs: DataFrame, trees: PackedTrees) -> Column:
    get_trees = cache_per_worker(docs.sparkSession, lambda: trees)

    def score_batch(texts: list[bytes]) -> tuple[Sequence, ...]:
        bits, n_coded = get_trees().code_lengths(texts)
        return bits.tolist(), n_coded

    return apply_text_udf(score_batch, "bits array<double>, n_coded double")


def _sum_partial_code_lengths(
    docs: DataFrame, model: LanguageModel, shard_groups: Sequence[Sequence[Part]]
) -> DataFrame:
    """Sum all shard groups into one ``code`` per ``text_key``, with bits in model language order."""
    partial_dfs = []
    for pass_no, shards in enumerate(shard_groups):
        idx_by_lang = {shard.lang: idx for idx, shard in enumerate(shards)}
        lang_indices = lit([idx_by_lang.get(lang, len(shards)) for lang in model.sizes])
        bits = transform(lang_indices, lambda idx: zeroifnull(get("code.bits", idx)))
        scored = staged(
            docs.select(
                text_key(),
                _compute_code_lengths(docs, model.fetch(shards)).alias("code"),
            )
        )
        term = struct(lit(pass_no).alias("pass_no"), bits.alias("bits")).alias("term")
        partial_dfs.append(scored.select("text_key", "code.n_coded", term))

    def add_term(totals: Column, term: Column) -> Column:
        return zip_with(totals, term.bits, lambda acc, x: acc + x)

    bits = aggregate(
        sort_array(collect_set("term")), lit([0.0] * len(model.sizes)), add_term
    )
    code = struct(bits.alias("bits"), F.max("n_coded").alias("n_coded")).alias("code")
    return reduce(DataFrame.union, partial_dfs).groupBy("text_key").agg(code)

"""Exact token counting with a two-level cache of pre-token lengths.

Supported tokenizers never merge across word boundaries, so a text's token count is the sum over its
pre-tokens. Each is looked up in a broadcast table of frequent pre-tokens, then in a per-worker
cache, and is encoded only if both miss. Pre-tokens are never shuffled, and caching does not affect
the counts.
"""

import json
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession

from crestcast.llm.frames import (
    cache_per_worker,
    apply_text_udf,
    text_or_empty,
    expand_struct,
)
from crestcast.llm.texts import chunk_bounds, hash_spans

# Each slot is 8 bytes: 4 MB for the broadcast table and 32 MB for each worker's cache.
_FREQUENT_SLOTS = 1 << 19
_CACHED_SLOTS = 1 << 22

_LENGTH_BITS = np.uint64(0xFFFF)

# The symbol SentencePiece uses to represent a space.
_WORD_BOUNDARY_MARKER = "▁"


class LengthTable:
    """Fixed-size hash table mapping a pre-token's 64-bit hash to its token count.

    The slot index encodes the low bits of the hash, so those bits are reused to store the length.
    Collisions overwrite the existing entry, so a lookup takes a single probe.
    """

    def __init__(self, n_slots: int):
        self.slots = np.zeros(n_slots, np.uint64)

    def _slot_of(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self.slots) - 1)

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the token count of each pre-token, or -1 on a miss."""
        entries = self.slots[self._slot_of(hashes)]
        stored = (entries & _LENGTH_BITS) * ((entries ^ hashes) <= _LENGTH_BITS)
        return stored.view(np.int64) - 1

    def put(self, hashes: np.ndarray, lengths: np.ndarray) -> None:
        """Store the lengths that fit in the length bits. On a collision, the last write wins."""
        fits = lengths < _LENGTH_BITS
        hashes = hashes[fits]
        stored = lengths[fits].astype(np.uint64) + np.uint64(1)
        self.slots[self._slot_of(hashes)] = hashes & ~_LENGTH_BITS | stored

    def vote(
        self, hashes: np.ndarray, lengths: np.ndarray, vote_counts: np.ndarray
    ) -> None:
        """Update slots by Boyer-Moore majority vote, favouring each one's most frequent pre-token.

        ``vote_counts`` tracks hits minus misses for each slot's current entry. The entry is
        evicted when its count goes negative.
        """
        slots = self._slot_of(hashes)
        np.add.at(vote_counts, slots, np.where(self.get(hashes) < 0, -1, 1))
        should_replace = vote_counts[slots] < 0
        self.put(hashes[should_replace], lengths[should_replace])
        vote_counts[slots[should_replace]] = 0


class _SentencePieceEncoder:
    """SentencePiece wrapper. The model prepends a space, so pre-tokens omit their leading space."""

    implied_spaces = 1

    def __init__(self, content: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def respects_words(self) -> bool:
        pieces = self.model.id_to_piece(list(range(self.model.vocab_size())))
        preserves_spaces = (
            self.model.normalize(" a  b ").replace(_WORD_BOUNDARY_MARKER, " ")
            == "  a  b "
        )
        return preserves_spaces and not any(
            _WORD_BOUNDARY_MARKER in piece.lstrip(_WORD_BOUNDARY_MARKER)
            for piece in pieces
        )

    def lengths(self, pre_tokens: list[bytes]) -> list[int]:
        return [len(ids) for ids in self.model.encode(pre_tokens, num_threads=1)]


class _JsonEncoder:
    """Wrapper for a Hugging Face ``tokenizers`` tokenizer."""

    implied_spaces = 0

    def __init__(self, content: bytes):
        self.model = tokenizers.Tokenizer.from_buffer(content)
        self.model.no_truncation()
        self.model.no_padding()

    def respects_words(self) -> bool:
        has_pre_tokenizer = json.loads(self.model.to_str())["pre_tokenizer"] is not None
        added_tokens = self.model.get_added_tokens_decoder().values()
        probe = [b"It's", b" 1984,", b"  in", b" the\n\nend", b" "]
        is_additive = [sum(self.lengths(probe))] == self.lengths([b"".join(probe)])
        return (
            has_pre_tokenizer
            and is_additive
            and not any(" " in t.content or t.rstrip for t in added_tokens)
        )

    def lengths(self, pre_tokens: list[bytes]) -> list[int]:
        texts = (pre_token.decode(errors="replace") for pre_token in pre_tokens)
        return [
            len(self.model.encode(text, add_special_tokens=False)) for text in texts
        ]


_ENCODERS = {"model": _SentencePieceEncoder, "json": _JsonEncoder}


class TokenCounter:
    """Per-worker token counter backed by the broadcast table and a local cache."""

    def __init__(self, kind: str, content: bytes, frequent_table: LengthTable):
        self.encoder = _ENCODERS[kind](content)
        self.frequent = frequent_table
        self.cached = LengthTable(_CACHED_SLOTS)

    def pre_tokens(
        self, texts: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return pre-token hashes, token counts and the index of each text's first pre-token."""
        data, starts, ends, text_offsets = _pretokenize(
            texts, self.encoder.implied_spaces
        )
        hashes = hash_spans(data, starts, ends)
        lengths = self.frequent.get(hashes)
        misses = np.flatnonzero(lengths < 0)
        lengths[misses] = self.cached.get(hashes[misses])
        misses = misses[lengths[misses] < 0]
        if len(misses):
            new_hashes, first_idx, inverse_idx = np.unique(
                hashes[misses], return_index=True, return_inverse=True
            )
            spans = zip(
                starts[misses[first_idx]].tolist(), ends[misses[first_idx]].tolist()
            )
            new_lengths = np.array(
                self.encoder.lengths([data[start:end] for start, end in spans])
            )
            self.cached.put(new_hashes, new_lengths)
            lengths[misses] = new_lengths[inverse_idx]
        return hashes, lengths, text_offsets

    def count(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the number of tokens in each text."""
        _, lengths, text_offsets = self.pre_tokens(texts)
        return np.add.reduceat(lengths, text_offsets)


def _pretokenize(
    texts: Sequence[bytes], implied_spaces: int
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Split at each space that follows a visible character and does not end its text.

    Every text yields at least one span. Skipping a split is always safe, so the few Unicode blocks
    containing whitespace or the word boundary marker are treated as entirely whitespace.
    """
    data = b"\n".join([b"\n\n", *texts, b""])
    codes = np.frombuffer(data, np.uint8)
    text_ends = np.cumsum([2, *(len(text) + 1 for text in texts)])
    is_boundary = np.zeros(len(codes), bool)
    is_boundary[3:] = (codes[3:] == ord(" ")) & (codes[2:-1] > ord(" "))
    is_boundary[3:] &= (codes[1:-2] != 0xC2) & (
        (codes[:-3] < 0xE1) | (codes[:-3] > 0xE3)
    )
    is_boundary[text_ends - 1] = False
    is_boundary[text_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    text_offsets = np.searchsorted(boundaries, text_ends[:-1])
    starts = boundaries[:-1] + implied_spaces
    starts[text_offsets] = text_ends[:-1] + 1
    return data, starts, boundaries[1:], text_offsets


def count_tokens(
    docs: DataFrame, tokenizer_path: str, sample_docs: int = 4000
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text``, matching the tokenizer's own library.

    The tokenizer is a SentencePiece ``.model`` or a ``tokenizers`` ``.json`` file at any path Spark
    can read. No BOS, EOS or padding tokens are added. Tokenizers that merge across words are
    rejected. Null or empty text has 0 tokens, duplicate rows get the same count, and empty input
    returns no rows. Texts are never truncated and need about 20 times their size in memory.

    The table of frequent pre-tokens is built from about ``sample_docs`` documents.
    """
    spark = docs.sparkSession
    kind, content = _read_tokenizer(spark, tokenizer_path)
    frequent_table = _build_frequent_length_table(docs, kind, content, sample_docs)
    get_counter = cache_per_worker(
        spark, partial(TokenCounter, kind, content, frequent_table)
    )
    return expand_struct(
        docs,
        apply_text_udf(lambda texts: [get_counter().count(texts)], "n_tokens long"),
    )


def _read_tokenizer(spark: SparkSession, path: str) -> tuple[str, bytes]:
    kind = path.rpartition(".")[2]
    if kind not in _ENCODERS:
        raise ValueError(f"{path} is neither a .model nor a .json tokenizer")
    content = bytes(spark.read.format("binaryFile").load(path).first()["content"])
    if not _ENCODERS[kind](content).respects_words():
        raise ValueError(f"the tokens of {path} cannot be counted word by word")
    return kind, content


def _build_frequent_length_table(
    docs: DataFrame, kind: str, content: bytes, sample_docs: int
) -> LengthTable:
    """Build the table from a bounded sample in a single task, collecting only the result."""

    def build_table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = LengthTable(_FREQUENT_SLOTS)
        vote_counts = np.zeros(_FREQUENT_SLOTS, np.int64)
        counter = TokenCounter(kind, content, table)
        for batch in batches:
            for start, end in chunk_bounds(pc.binary_length(batch["text"]).to_numpy()):
                hashes, lengths, _ = counter.pre_tokens(
                    batch["text"][start:end].to_pylist()
                )
                table.vote(hashes, lengths, vote_counts)
        yield pa.record_batch({"slots": [table.slots.tobytes()]})

    texts = docs.select(text_or_empty().cast("binary").alias("text"))
    sample = texts.sample(min(sample_docs / max(texts.count(), 1), 1.0), seed=0)
    frequent_table = LengthTable(_FREQUENT_SLOTS)
    for (slots,) in (
        sample.repartition(1).mapInArrow(build_table, "slots binary").collect()
    ):
        frequent_table.slots = np.frombuffer(slots, np.uint64)
    return frequent_table

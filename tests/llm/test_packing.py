"""Tests for best-fit packing, verified by a linear scan of bins and by reassembling documents."""

import random
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from crestcast.llm.packing import pack_best_fit, pack_documents
from tests.llm.support import collect_sorted

SIZES_SCHEMA = "doc_id long, n_tokens long, source string, cluster long"
BITS = st.sampled_from([0, 1, 2, 4, 8])


@given(st.lists(st.tuples(st.integers(1, 10), BITS, BITS), max_size=40))
def test_selects_fullest_compatible_bin(pieces):
    bins = []
    for piece, placement in zip(pieces, pack_best_fit(pieces, 10)):
        loads = [sum(size for size, _, _ in bin_pieces) for bin_pieces in bins]
        candidate_bins = [
            bin_id
            for bin_id, bin_pieces in enumerate(bins)
            if loads[bin_id] + piece[0] <= 10
            and not any(
                source & piece[1] or cluster & piece[2]
                for _, source, cluster in bin_pieces
            )
        ]
        if candidate_bins:
            best_bin = max(candidate_bins, key=loads.__getitem__)
            assert placement == (best_bin, loads[best_bin])
            bins[best_bin].append(piece)
        else:
            assert placement == (len(bins), 0)
            bins.append([piece])


def collect_and_validate_bins(result, rows, capacity):
    """Assert each token is packed exactly once and bin constraints hold; return pieces by bin."""
    bins = defaultdict(list)
    pieces_by_doc = defaultdict(list)
    for piece in result.orderBy("bin_offset").collect():
        pieces_by_doc[
            piece.doc_id, piece.doc_tokens, piece.source, piece.cluster, piece.copy_no
        ].append(piece)
        assert (piece.bin_id is None) == (piece.n_tokens == 0)
        if piece.n_tokens:
            assert piece.bin_offset == sum(
                other.n_tokens for other in bins[piece.bin_id]
            )
            assert piece.bin_offset + piece.n_tokens <= capacity
            bins[piece.bin_id].append(piece)
    assert Counter(key[:4] for key in pieces_by_doc) == Counter(
        (r[0], r[1] or 0, *r[2:]) for r in rows
    )
    for (_, n_tokens, *_), pieces in pieces_by_doc.items():
        token_positions = [
            piece.token_start + i for piece in pieces for i in range(piece.n_tokens)
        ]
        assert sorted(token_positions) == list(range(n_tokens)) and len(pieces) == max(
            -(-n_tokens // capacity), 1
        )
    for pieces in bins.values():
        for column in ("source", "cluster"):
            non_null_values = [
                piece[column] for piece in pieces if piece[column] is not None
            ]
            assert len(non_null_values) == len(set(non_null_values))
    return bins


def test_packs_efficiently_with_skewed_source_and_cluster(spark):
    rng = random.Random(0)

    def sample_skewed_key(n_values):
        return 0 if rng.random() < 1 / 3 else rng.randrange(n_values)

    rows = [
        (i, rng.randint(1, 150), f"s{sample_skewed_key(20)}", sample_skewed_key(2000))
        for i in range(3000)
    ]
    docs = spark.createDataFrame(rows, SIZES_SCHEMA)
    result = pack_documents(docs, 100, group_pieces=1000)
    assert (
        sum(row[1] for row in rows)
        / (100 * len(collect_and_validate_bins(result, rows, 100)))
        > 0.93
    )
    assert collect_sorted(result, "*") == collect_sorted(
        pack_documents(docs.repartition(7), 100, 1000), "*"
    )


def test_distributes_duplicate_rows_across_groups(spark):
    rows = [(1, 30, None, None)] * 9000
    bins = collect_and_validate_bins(
        pack_documents(spark.createDataFrame(rows, SIZES_SCHEMA), 100, 500), rows, 100
    )
    assert max(Counter(bin_id >> 32 for bin_id in bins).values()) < 220


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    rows = [
        (1, 0, "a", 1),
        (2, None, "a", 2),
        (None, 5, None, None),
        (3, 100, "a", 3),
        (3, 7, "b", 3),
    ]
    rows += [(4, 40, "c", 4)] * 2 + [(5, 50_001, "c", 5), (None, None, None, None)]
    extra_columns = {
        name: lit("mine")
        for name in ("group", "count", "bin_id", "piece_no", "doc_tokens")
    }
    collect_and_validate_bins(
        pack_documents(
            spark.createDataFrame(rows, SIZES_SCHEMA).withColumns(extra_columns), 100
        ),
        rows,
        100,
    )
    assert pack_documents(spark.createDataFrame([], SIZES_SCHEMA)).count() == 0

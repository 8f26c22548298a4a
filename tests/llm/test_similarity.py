"""Tests for the similarity join and its components against brute-force references."""

import random
from unittest.mock import patch

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from crestcast import runtime
from crestcast.llm import minhash, similarity
from crestcast.llm.components import connected_components
from crestcast.llm.forest import LSHForest
from crestcast.llm.similarity import drop_near_duplicates, find_near_duplicates
from tests.llm.brute_force import similarity_classes
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    sort_rows,
    collect_sorted,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def apply_random_edits(text, seed, n_edits):
    rng = random.Random(str(seed))
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def assert_matches_brute_force(spark, rows):
    result = find_near_duplicates(documents(spark, rows))
    expected = similarity_classes([row[:2] for row in rows])
    assert collect_sorted(
        result, "doc_id", "text", "class_id", "class_size", "n_links"
    ) == sort_rows(expected)


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h"),
        (2, "A b  c d e f\ng h i"),
        (3, "a b c d e f g h i j"),
        (4, "a b c d e f g"),
        (5, "so short"),
        (6, "So Short"),
    ]
    result = find_near_duplicates(documents(spark, rows))
    assert collect_sorted(result, "doc_id", "class_id", "n_links", "is_first") == [
        (1, 1, 1, True),
        (2, 1, 2, False),
        (3, 1, 1, False),
        (4, 4, 0, True),
        (5, 5, 1, True),
        (6, 5, 1, False),
    ]


@pytest.mark.parametrize("crowded", [10, 4096])
def test_clusters_chains_and_boilerplate_across_tiles(
    spark, as_if_large, monkeypatch, crowded
):
    monkeypatch.setattr(similarity, "CROWDED_NODES", crowded)
    monkeypatch.setattr(similarity, "BLOCK_NODES", 25)
    cluster = [
        apply_random_edits(generate_text("family", 150), i, i % 4) for i in range(160)
    ]
    chain = [
        " ".join(generate_text("chain", 600).split()[pos : pos + 100])
        for pos in range(0, 400, 8)
    ]
    boilerplate = [
        f"{generate_text('notice', 70)} {generate_text(i, 5 + i % 30)}"
        for i in range(90)
    ]
    pairs = [
        apply_random_edits(generate_text(("pair", i // 2), 100), i, i % 3)
        for i in range(100)
    ]
    texts = cluster + chain + boilerplate + pairs
    random.Random(0).shuffle(texts)
    with patch.object(similarity, "_verify", wraps=similarity._verify) as verify_spy:
        assert_matches_brute_force(spark, list(enumerate(texts)))
    block_sizes = verify_spy.call_args.args[1].groupBy("block").count().collect()
    assert max(size for _, size in block_sizes) == 25


def test_large_sparse_cluster_respects_block_size_and_finds_all_links(spark):
    n_texts, n_words = 16_000, 100
    is_edited = np.random.default_rng(0).random((n_texts, n_words)).argsort() < 2
    rows = [
        (
            i,
            " ".join(
                f"edit{i}x{pos}" if edited else f"w{pos}"
                for pos, edited in enumerate(mask)
            ),
        )
        for i, mask in enumerate(is_edited.tolist())
    ]
    # Edited words are unique to each text, so two texts share only the shingles intact in both.
    is_intact = (~sliding_window_view(is_edited, 5, axis=1).any(axis=2)).astype(float)
    expected = []
    for batch in np.array_split(np.arange(n_texts), 100):
        n_shared = is_intact[batch] @ is_intact.T
        n_shared[np.arange(len(batch)), batch] = 0
        expected.extend(
            (n_shared / (2 * is_intact.shape[1] - n_shared) >= 0.8).sum(axis=1)
        )

    with patch.object(similarity, "_verify", wraps=similarity._verify) as verify_spy:
        actual = collect_sorted(
            find_near_duplicates(documents(spark, rows)), "doc_id", "n_links"
        )
    block_sizes = verify_spy.call_args.args[1].groupBy("block").count().collect()
    assert max(size for _, size in block_sizes) == similarity.BLOCK_NODES
    np.testing.assert_array_equal([n_links for _, n_links in actual], expected)


def test_documents_sharing_only_boilerplate_are_not_compared(spark, monkeypatch):
    boilerplate = generate_text("notice", 70)
    original_verify = similarity._verify
    n_verified = []

    def verify_spy(tiles, blocks, *args):
        n_verified.append(blocks.count())
        return original_verify(tiles, blocks, *args)

    monkeypatch.setattr(similarity, "CROWDED_NODES", 1)
    monkeypatch.setattr(similarity, "_verify", verify_spy)
    bodies = [" ".join(f"w{i}x{pos}" for pos in range(30)) for i in range(3000)]
    rows = [
        (i, f"{boilerplate} {body}")
        for i, body in enumerate([*bodies, f"{bodies[7]} too"])
    ]
    linked_df = find_near_duplicates(documents(spark, rows)).filter("n_links > 0")
    assert collect_sorted(linked_df, "doc_id", "class_id") == [
        (7, 7),
        (3000, 7),
    ] and n_verified == [2]


@pytest.fixture
def tile_counts(monkeypatch):
    """Record the number of tiles each join verifies, using a block size of ten nodes."""
    original_verify, counts = similarity._verify, []

    def verify_spy(tiles, *args):
        counts.append(tiles.count())
        return original_verify(tiles, *args)

    monkeypatch.setattr(similarity, "BLOCK_NODES", 10)
    monkeypatch.setattr(similarity, "_verify", verify_spy)
    return counts


def test_counts_dense_cluster_links_without_verifying_tiles(spark, tile_counts):
    rows = [(i, f"{generate_text('family', 100)} page{i % 150}") for i in range(200)]
    assert_matches_brute_force(
        spark, [*rows, rows[0], (None, rows[1][1]), (200, generate_text("lone", 50))]
    )
    assert tile_counts == [0]


def test_deduplicates_sparse_cluster_without_verifying_tiles(spark, tile_counts):
    original = generate_text("family", 100)
    texts = [
        *(apply_random_edits(original, i, 2) for i in range(200)),
        original,
        generate_text("lone", 50),
    ]
    deduped_df = drop_near_duplicates(documents(spark, enumerate(texts)))
    assert collect_sorted(deduped_df, "doc_id") == [(0,), (201,)] and tile_counts == [0]


@pytest.fixture(params=[runtime.BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", request.param)


def test_edge_case_rows_match_brute_force(spark, either_join):
    assert_matches_brute_force(spark, edge_case_rows())


def test_keeps_one_row_per_cluster(spark, either_join):
    blank_rows = edge_case_rows()[2:5]
    docs = with_conflicting_columns(
        documents(spark, edge_case_rows()[:-1] + blank_rows)
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [doc_id for (doc_id,) in collect_sorted(deduped_df, "doc_id")] == [
        1,
        3,
        4,
        5,
        6,
        7,
        8,
        8,
        None,
    ]


def test_preserves_columns_and_handles_empty_input(spark):
    result = find_near_duplicates(
        with_conflicting_columns(documents(spark, edge_case_rows()[:4]))
    )
    assert_columns_preserved(result, "class_id", "n_links", "is_first")
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_minhash_signatures_estimate_jaccard_similarity():
    pairs = [
        (generate_text(i, 200), apply_random_edits(generate_text(i, 200), i, 5))
        for i in range(60)
    ]
    sets = minhash.build_shingle_sets(
        [text.encode() for pair in pairs for text in pair], 5
    )
    signatures = minhash.compute_signatures(sets, 192)
    exact_jaccard = [
        len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        for a, b in zip(sets[::2], sets[1::2])
    ]
    errors = (signatures[::2] == signatures[1::2]).mean(axis=1) - exact_jaccard
    assert abs(errors.mean()) < 0.012 and errors.std() < 0.04


def test_counts_intersections_with_rare_and_frequent_elements():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.geometric(0.01, 80)).astype(np.uint64) for _ in range(90)]
    expected = [
        [len(np.intersect1d(left, right)) for right in sets[50:]] for left in sets[:50]
    ]
    assert minhash.count_intersections(sets[:50], sets[50:]).tolist() == expected


def test_lsh_prefix_depth_decreases_for_less_similar_pairs(spark):
    forest = LSHForest()

    def compute_depth(n_edits):
        texts = [
            apply_random_edits(generate_text(i // 2, 600), i, n_edits).encode()
            for i in range(1200)
        ]
        signatures = minhash.compute_signatures(
            minhash.build_shingle_sets(texts, 5), forest.n_hashes
        )
        signatures_df = spark.createDataFrame(
            [(row.tobytes(),) for row in signatures], "signature binary"
        )
        return forest.adapted_depth(signatures_df, 0.8, 0.999)

    assert (
        compute_depth(n_edits=1)
        > compute_depth(n_edits=6)
        == forest.depth_for({0.8: 1}, 0.999)
    )


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(100, 164), 64)
    edges = [
        *zip(path, path[1:]),
        *((50, leaf) for leaf in range(1, 40)),
        (7, 7),
        (70, 70),
    ]
    roots = connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = {node: 100 for node in range(101, 164)} | {
        node: 1 for node in [*range(2, 40), 50]
    }
    assert dict(roots.collect()) == expected

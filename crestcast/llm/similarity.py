"""Near-duplicate detection using a self-join on the Jaccard similarity of word shingles.

1. Documents with identical shingle sets are collapsed into one *node*, shuffled as a numeric id.
2. An LSH forest (see ``forest``) assigns nodes to branches. Skewed branches, typically caused by
   boilerplate, are split by their nodes' rarest shingles with no loss of recall.
3. Nodes are grouped into *regions* by the largest nearby branch, to co-locate near duplicates.
   In a large region, nodes are compared with a single *pivot*. Those similar enough form a *pivot
   group* (the ``family`` column), whose internal links are inferred without pairwise comparison.
4. Nodes are packed into size-bounded *blocks*. Two blocks that share a branch form a candidate
   *block pair* (the ``tile`` column), unless they belong to the same pivot group.
5. Each block pair is verified with exact similarities. A node pair occurs in at most one block
   pair, so tasks only need to emit link counts and a spanning forest, never the node pairs.
6. The pivot groups and spanning forests are merged into duplicate classes.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    xxhash64,
)

from crestcast.llm import minhash
from crestcast.llm.components import connected_components
from crestcast.llm.forest import LSHForest
from crestcast.llm.frames import (
    document_key,
    apply_text_udf,
    staged,
    stage_narrow_table,
    text_or_empty,
    unwrap_columns,
    rebatch_by_key,
    wrap_columns,
)
from crestcast.llm.texts import chunk_bounds, run_starts
from crestcast.operators.running import running_sums
from crestcast.operators.skew import join_summary, salted_join
from crestcast.runtime import (
    broadcast_if_small,
    reduce_partitions,
    get_parallelism,
    materialize_and_check_size,
)

THRESHOLD = 0.8
SHINGLE_WORDS = 5
TARGET_RECALL = 0.99999

# A block is full once it reaches either the shingle limit or the node limit.
BLOCK_SHINGLES = 1 << 18
BLOCK_NODES = 512

# Above about eight blocks, counting a branch's shingles is cheaper than verifying its block pairs.
CROWDED_NODES = 4096

# Above this many blocks, comparing a region with its pivot is cheaper than verifying block pairs.
FAMILY_BLOCKS = 4

_NO_FAMILY = -1
_ROUNDING_MARGIN = 1e-9
_ROWS_SHINGLED_TOGETHER = 128

_salted_lookup_join = partial(salted_join, right_is_unique=True)

# Looks up the ``text`` for each ``node`` in a DataFrame.
_TextLookup = Callable[[DataFrame], DataFrame]


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    target_recall: float = TARGET_RECALL,
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Adds ``class_id``, the id of the earliest document in the connected component; ``class_size``,
    its row count; ``n_links``, the number of other rows directly linked to this one; and
    ``is_first``, which flags the earliest document. Every link is verified exactly, and the
    expected recall over all links is ``target_recall``.

    Text is lowercased and split on whitespace. A text with fewer than ``shingle_words`` words is a
    single shingle. A text that is null or has no words has no links and forms a singleton class.
    Duplicate rows are linked to each other and get the same result. A class whose ids are all null
    has a null id, and empty input returns no rows. Each text is shingled in full regardless of
    length, using about fifteen times its size in memory.

    Exact duplicates need no comparisons. Near duplicates within half the maximum distance of their
    pivot need one comparison each: Jaccard distance satisfies the triangle inequality, so they are
    all linked. The remaining links are counted pairwise, in block pairs of bounded size.
    """
    pivot_threshold = (1 + threshold) / 2 + _ROUNDING_MARGIN
    classes = _cluster_documents(
        docs, threshold, pivot_threshold, shingle_words, target_recall, forest
    )
    first_doc_key = coalesce("root", "doc_key")
    return unwrap_columns(
        join_summary(wrap_columns(docs, document_key()), classes, ["doc_key"], "left"),
        class_id=first_doc_key["doc_id"],
        class_size=coalesce("class_size", lit(1)),
        n_links=coalesce("n_links", lit(0)),
        is_first=first_doc_key == col("doc_key"),
    )


def label_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    target_recall: float = TARGET_RECALL,
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Add only ``class_id`` (see ``find_near_duplicates``), avoiding the cost of counting links."""
    classes = _cluster_documents(
        docs, threshold, threshold, shingle_words, target_recall, forest
    )
    labeled = join_summary(
        wrap_columns(docs, document_key()), classes, ["doc_key"], "left"
    )
    return unwrap_columns(labeled, class_id=coalesce("root", "doc_key")["doc_id"])


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    target_recall: float = TARGET_RECALL,
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Deduplicate to one row per ``find_near_duplicates`` class, keeping the earliest document.

    Link counts are not needed, so texts linked to the same pivot are never compared with each
    other. If the classes are small enough to broadcast, unique documents are not shuffled.
    """
    classes = _cluster_documents(
        docs, threshold, threshold, shingle_words, target_recall, forest
    )
    is_later = (col("root") != col("doc_key")).alias("is_later")
    duplicate_flags, can_broadcast = materialize_and_check_size(
        classes.select("doc_key", is_later)
    )
    rows = wrap_columns(
        docs, document_key(), text_or_empty().rlike(r"\S").alias("has_words")
    )
    should_keep = ~coalesce("is_later", lit(False))
    if not can_broadcast:
        deduplicated = rows.dropDuplicates(["doc_key"])
        return unwrap_columns(
            deduplicated.join(duplicate_flags, "doc_key", "left").filter(should_keep)
        )
    first_docs = rows.join(broadcast(duplicate_flags), "doc_key", "left").filter(
        should_keep
    )
    # Duplicate rows link to each other, so ``is_later`` is non-null unless they have no words.
    needs_dedup = col("is_later").isNotNull() | ~col("has_words")
    deduplicated = first_docs.filter(needs_dedup).dropDuplicates(["doc_key"])
    return unwrap_columns(first_docs.filter(~needs_dedup).unionByName(deduplicated))


def _cluster_documents(
    docs: DataFrame,
    threshold: float,
    pivot_threshold: float,
    shingle_words: int,
    target_recall: float,
    forest: LSHForest,
) -> DataFrame:
    """Return ``root``, ``class_size`` and ``n_links`` for each linked ``doc_key``.

    Texts with a similarity of at least ``pivot_threshold`` to the same pivot are treated as linked.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must lie in (0, 1], and a shingle needs at least one word"
        )
    sketch_fn = partial(
        _compute_sketches, shingle_words=shingle_words, n_hashes=forest.n_hashes
    )
    sketch_col = apply_text_udf(
        sketch_fn, "set_hash string, n_shingles long, signature binary"
    )
    doc_sketches = docs.select(document_key(), sketch_col.alias("sketch")).select(
        "doc_key", "sketch.*"
    )
    doc_sketches = staged(doc_sketches.filter(col("n_shingles") > 0))
    sets = doc_sketches.groupBy("set_hash").agg(
        F.min("doc_key").alias("doc_key"),
        count("*").alias("n_rows"),
        first("n_shingles").alias("n_shingles"),
        first("signature").alias("signature"),
    )
    # Node ids are read only from the staged table, so they stay stable across task retries.
    sets = staged(sets.withColumn("node", monotonically_increasing_id()))

    depth = forest.adapted_depth(sets, threshold, target_recall)
    leaves = staged(forest.branches(sets, depth))
    texts_of = partial(_lookup_node_texts, sets=sets, docs=docs)
    leaves = _split_skewed_branches(leaves, texts_of, threshold, shingle_words)
    node_regions = _assign_pivots(
        _assign_regions(leaves, sets), texts_of, pivot_threshold, shingle_words
    )
    blocks = stage_narrow_table(_assign_blocks(node_regions))
    verified = staged(
        _verify(
            _build_block_pairs(leaves, blocks),
            blocks,
            texts_of,
            threshold,
            shingle_words,
        )
    )
    links = verified.unionByName(_link_pivot_groups(blocks))

    results = _salted_lookup_join(
        doc_sketches, _build_duplicate_classes(sets, links), ["set_hash"], "inner"
    )
    return results.select("doc_key", "root", "class_size", "n_links").distinct()


def _compute_sketches(
    texts: list[bytes], shingle_words: int, n_hashes: int
) -> tuple[Sequence, ...]:
    sets = minhash.build_shingle_sets(texts, shingle_words)
    signatures = [
        signature.tobytes() for signature in minhash.compute_signatures(sets, n_hashes)
    ]
    return (
        [xxhash.xxh3_128_hexdigest(shingles) for shingles in sets],
        [len(shingles) for shingles in sets],
        signatures,
    )


def _lookup_node_texts(nodes: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    node_keys = broadcast_if_small(
        sets.select("node", "doc_key").join(nodes, "node", "left_semi")
    )
    texts = docs.select(document_key(), text_or_empty().cast("binary").alias("text"))
    return (
        texts.join(node_keys, "doc_key").select("node", "text").dropDuplicates(["node"])
    )


def _split_skewed_branches(
    leaves: DataFrame, texts_of: _TextLookup, threshold: float, shingle_words: int
) -> DataFrame:
    """Replace skewed branches with branches keyed on each node's rarest shingles.

    This is prefix filtering: a linked node lacks at most a fraction ``1 - threshold`` of the
    other's shingles, so their rarest-first prefixes of that length plus one must overlap. Shared
    boilerplate alone then no longer produces candidate pairs.
    """
    branch_sizes = reduce_partitions(leaves.groupBy("branch").count())
    skewed_branches = broadcast_if_small(
        branch_sizes.filter(col("count") > CROWDED_NODES).select("branch")
    )
    if skewed_branches.isEmpty():
        return leaves

    def compute_shingles(texts: list[bytes]) -> list[list[np.ndarray]]:
        return [
            [
                shingles.view(np.int64)
                for shingles in minhash.build_shingle_sets(texts, shingle_words)
            ]
        ]

    nodes = texts_of(leaves.join(skewed_branches, "branch", "left_semi"))
    nodes = nodes.select(
        "node", apply_text_udf(compute_shingles, "shingles array<long>").alias("set")
    )
    size = F.size("set.shingles").alias("size")
    shingle = explode("set.shingles").alias("branch")
    node_shingles = staged(nodes.select("node", size, shingle))
    with_counts = _salted_lookup_join(
        node_shingles, node_shingles.groupBy("branch").count(), ["branch"], "inner"
    )
    frequency_rank = row_number().over(
        Window.partitionBy("node").orderBy("count", "branch")
    )
    in_prefix = col("rarity") <= col("size") - floor(col("size") * threshold) + 1
    prefixes = with_counts.withColumn("rarity", frequency_rank).filter(
        in_prefix & (col("count") > 1)
    )
    return staged(
        leaves.join(skewed_branches, "branch", "left_anti").unionByName(
            prefixes.select(*leaves.columns)
        )
    )


def _assign_regions(leaves: DataFrame, sets: DataFrame) -> DataFrame:
    """Assign a ``region`` to each node that shares a branch with another node.

    A node's ``home`` is its largest branch, and its ``region`` is the largest ``home`` of any node
    in its branches. ``company`` is the total size of its branches, and ``share`` is the fraction of
    a block's capacity that it uses.
    """
    branch_sizes = leaves.groupBy("branch").count().filter(col("count") > 1)
    largest_branch = F.max(struct("count", "branch"))
    total_branch_size = F.sum("count")
    node_stats = _salted_lookup_join(leaves, branch_sizes, ["branch"], "inner").groupBy(
        "node"
    )
    node_stats = node_stats.agg(
        largest_branch.alias("home"), total_branch_size.alias("company")
    )
    block_fraction = greatest(
        col("n_shingles") / BLOCK_SHINGLES, lit(1 / BLOCK_NODES)
    ).alias("share")
    node_stats = stage_narrow_table(
        node_stats.join(
            sets.select("node", "n_rows", "n_shingles", block_fraction), "node"
        )
    )

    branch_regions = (
        leaves.join(node_stats, "node")
        .groupBy("branch")
        .agg(F.max("home").alias("met"))
    )
    region = F.max("met")["branch"].alias("region")
    regions = (
        _salted_lookup_join(leaves, branch_regions, ["branch"], "inner")
        .groupBy("node")
        .agg(region)
    )
    return stage_narrow_table(regions.join(node_stats, "node"))


def _assign_pivots(
    node_regions: DataFrame,
    texts_of: _TextLookup,
    pivot_threshold: float,
    shingle_words: int,
) -> DataFrame:
    """In large regions, set ``pivot`` on nodes whose similarity to it meets ``pivot_threshold``.

    The pivot is the node with the largest total branch size (``company``), which tends to be
    central among its near duplicates. A poor choice only leaves more nodes to verify pairwise.
    """
    central_node = F.max(
        struct("company", "node", col("n_shingles").alias("pivot_shingles"))
    )
    regions = node_regions.groupBy("region").agg(
        central_node.alias("central"), F.sum("share").alias("size")
    )
    large_regions = regions.filter(col("size") > FAMILY_BLOCKS)
    pivots = stage_narrow_table(large_regions.select("region", "central.*"))
    if pivots.isEmpty():
        return node_regions.withColumn("pivot", lit(None).cast("long"))

    size_cols = ["n_shingles", "pivot_shingles"]
    with_sizes = _salted_lookup_join(
        node_regions, pivots.select("region", "pivot_shingles"), ["region"], "inner"
    )
    size_filter = least(*size_cols) / greatest(*size_cols) >= pivot_threshold
    candidates = stage_narrow_table(
        with_sizes.filter(size_filter).select("node", "region")
    )
    candidates = staged(texts_of(candidates).join(candidates, "node"))
    pivots = candidates.join(
        broadcast_if_small(pivots.select("node")), "node", "left_semi"
    )
    pivots = stage_narrow_table(
        pivots.withColumnsRenamed({"node": "pivot", "text": "pivot_text"})
    )

    similarity_fn = partial(_compute_similarities, shingle_words=shingle_words)
    similarity_col = apply_text_udf(
        similarity_fn, "similarity double", col("pivot_text")
    )
    scored = _salted_lookup_join(candidates, pivots, ["region"], "inner").withColumn(
        "compared", similarity_col
    )
    matches = scored.filter(col("compared.similarity") >= pivot_threshold).select(
        "node", "pivot"
    )
    return stage_narrow_table(node_regions.join(matches, "node", "left"))


def _compute_similarities(
    texts: list[bytes], others: list[bytes], shingle_words: int
) -> list[list[float]]:
    unique_texts = list({*texts, *others})
    sets = dict(
        zip(unique_texts, minhash.build_shingle_sets(unique_texts, shingle_words))
    )
    return [
        [minhash.jaccard(sets[text], sets[other]) for text, other in zip(texts, others)]
    ]


def _assign_blocks(node_regions: DataFrame) -> DataFrame:
    """Assign each node a ``block``. Each pivot group becomes a separate region with its own blocks.

    Nodes in a region are ordered by ``home`` and packed sequentially. A block therefore exceeds its
    capacity by at most its last node, and only a region's last block is underfilled. This matters
    because each extra block requires another copy of the texts in every block it is paired with.
    """
    node_regions = node_regions.withColumn("region", xxhash64("region", "pivot"))
    totals = node_regions.groupBy("region").agg(F.sum("n_rows").alias("region_rows"))
    with_totals = _salted_lookup_join(node_regions, totals, ["region"], "inner")
    sum_cols = {"filled": col("share")}
    cumulative = running_sums(
        reduce_partitions(with_totals), ["region"], ["region", "home", "node"], sum_cols
    )
    block = xxhash64("region", floor(col("filled") - col("share") + _ROUNDING_MARGIN))
    return cumulative.select(
        "node", "n_rows", "pivot", "region_rows", block.alias("block")
    )


def _link_pivot_groups(blocks: DataFrame) -> DataFrame:
    """Link each ``node`` in a pivot group to the group's other rows, with the pivot as ``root``."""
    n_links = (col("region_rows") - col("n_rows")).alias("n_links")
    members = blocks.filter(col("pivot").isNotNull())
    return members.select("node", col("pivot").alias("root"), n_links)


def _build_block_pairs(leaves: DataFrame, blocks: DataFrame) -> DataFrame:
    """Pair each ``block`` with every ``partner`` outside its pivot group that shares a branch.

    A block with no pivot group is also paired with itself. Blocks are joined to a branch's pivot
    groups first and then to those groups' blocks, so pairs within a group are never generated.
    """
    pivot_group = coalesce("pivot", lit(_NO_FAMILY))
    branch_blocks = leaves.join(blocks, "node").select(
        "branch", "block", pivot_group.alias("family")
    )
    branch_blocks = stage_narrow_table(branch_blocks.distinct())
    partners = branch_blocks.toDF("branch", "partner", "other")
    join_keys = ["branch", "other"]
    join = partial(
        salted_join, how="inner", spread_by=["block"], left_sources=[partners]
    )
    candidates = join(branch_blocks, partners.select(*join_keys).distinct(), ["branch"])
    needs_comparison = (col("family") != col("other")) | (col("family") == _NO_FAMILY)
    return (
        join(candidates.filter(needs_comparison), partners, join_keys)
        .select("block", "partner")
        .distinct()
    )


def _verify(
    tiles: DataFrame,
    blocks: DataFrame,
    texts_of: _TextLookup,
    threshold: float,
    shingle_words: int,
) -> DataFrame:
    """Return the linked row count and local ``root`` of each linked ``node`` in each block pair."""
    pair_rows = (
        texts_of(blocks)
        .join(blocks.join(tiles, "block"), "node")
        .select(
            xxhash64(least("block", "partner"), greatest("block", "partner")).alias(
                "tile"
            ),
            (col("block") <= col("partner")).alias("is_left"),
            (col("block") >= col("partner")).alias("is_right"),
            "node",
            "n_rows",
            "text",
        )
    )

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile", _ROWS_SHINGLED_TOGETHER):
            yield _find_links_in_block_pairs(batch, threshold, shingle_words)

    partitioned = pair_rows.repartition(get_parallelism(pair_rows.sparkSession), "tile")
    output_template = pair_rows.select(
        "node", col("node").alias("root"), col("n_rows").alias("n_links")
    )
    return partitioned.sortWithinPartitions("tile", "node").mapInArrow(
        verify_partition, output_template.schema
    )


def _find_links_in_block_pairs(
    rows: pa.RecordBatch, threshold: float, shingle_words: int
) -> pa.RecordBatch:
    texts, sets = rows["text"].to_pylist(), []
    for start, end in chunk_bounds(np.array([len(text) for text in texts])):
        sets += minhash.build_shingle_sets(texts[start:end], shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    weights = rows["n_rows"].to_numpy()
    is_left, is_right = (rows[side].to_numpy(False) for side in ("is_left", "is_right"))
    n_links = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    for row_indices in np.split(
        np.arange(len(rows)), run_starts(rows["tile"].to_numpy())[1:]
    ):
        left, right = (
            row_indices[is_left[row_indices]],
            row_indices[is_right[row_indices]],
        )
        is_self_pair = len(left) + len(right) > len(row_indices)
        left, right = (left[:-1], right[1:]) if is_self_pair else (left, right)
        if len(left):
            intersections = minhash.count_intersections(
                [sets[i] for i in left], [sets[i] for i in right]
            )
            is_link = (
                intersections / (sizes[left, None] + sizes[right] - intersections)
                >= threshold
            )
            left_idx, right_idx = np.nonzero(
                np.triu(is_link) if is_self_pair else is_link
            )
            np.add.at(n_links, left[left_idx], weights[right[right_idx]])
            np.add.at(n_links, right[right_idx], weights[left[left_idx]])
            _union_roots(roots, left[left_idx], right[right_idx])
    links = {"node": rows["node"], "root": rows["node"].take(roots), "n_links": n_links}
    return pa.record_batch(links).filter(n_links > 0)


def _union_roots(roots: np.ndarray, nodes: np.ndarray, others: np.ndarray) -> None:
    """Union linked nodes in place so ``roots`` holds the smallest index in each component."""
    while (roots_differ := roots[nodes] != roots[others]).any():
        nodes = roots[nodes[roots_differ]]
        others = roots[others[roots_differ]]
        np.minimum.at(roots, np.maximum(nodes, others), np.minimum(nodes, others))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _build_duplicate_classes(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``root``, ``class_size`` and ``n_links`` for each ``set_hash`` with linked rows."""
    external_links = links.groupBy("node").agg(F.sum("n_links").alias("n_outside"))
    n_links = col("n_rows") - 1 + coalesce("n_outside", lit(0))
    linked = sets.join(external_links, "node", "left").filter(n_links > 0)
    linked = linked.join(
        connected_components(links.select("node", "root")), "node", "left"
    )
    component = coalesce("root", "node").alias("component")
    linked = stage_narrow_table(
        linked.select(
            "set_hash", "doc_key", "n_rows", n_links.alias("n_links"), component
        )
    )
    totals = linked.groupBy("component").agg(
        F.min("doc_key").alias("root"), F.sum("n_rows").alias("class_size")
    )
    labeled = _salted_lookup_join(linked, totals, ["component"], "inner")
    return stage_narrow_table(
        labeled.select("set_hash", "root", "class_size", "n_links")
    )

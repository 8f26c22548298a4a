"""Shard linked documents using balanced label propagation (Ugander and Backstrom, 2013).

Each linked document is first labelled with the minimum id among itself and its neighbours.
Documents that share a label are contracted into a weighted node, which is assigned to a shard as a
unit. In each subsequent iteration, a document proposes a move to the shard with most of its
neighbours. Proposals are accepted in order of gain, subject to quotas that keep every shard within
capacity. Unlinked documents then fill the remaining capacity. Uses only built-in Spark functions,
and collects only per-shard and per-weight counts to the driver.
"""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    from_json,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from crestcast.llm.frames import (
    IterationStager,
    staged,
    stage_narrow_table,
    unwrap_columns,
    wrap_columns,
)
from crestcast.llm.quotas import compute_weighted_quotas
from crestcast.operators.relations import explode_rows
from crestcast.operators.running import preceding_rows_window
from crestcast.operators.skew import salted_join
from crestcast.runtime import reduce_partitions, get_parallelism

_BANDS_PER_TASK = 8
_QUOTAS_SCHEMA = "array<struct<weight: long, shards: array<int>, ends: array<long>>>"


def link_groups(docs: DataFrame, group: str) -> DataFrame:
    """Link each ``doc_id`` to a ``neighbour``, the minimum id with the same non-null ``group``."""
    members = docs.select("doc_id", col(group).alias("group")).dropna()
    hubs = members.groupBy("group").agg(
        F.min("doc_id").alias("neighbour"), count("*").alias("n")
    )
    links = salted_join(
        members, hubs.filter(col("n") > 1), ["group"], "inner", right_is_unique=True
    )
    return links.filter(col("doc_id") != col("neighbour")).select("doc_id", "neighbour")


def assign_shards(
    docs: DataFrame, links: DataFrame, n_shards: int = 16, min_gain: float = 0.0
) -> DataFrame:
    """Add a ``shard`` that cuts few ``links`` and a contiguous, zero-based ``slot`` in hash order.

    Shard row counts differ by at most one, regardless of the links. A group from ``link_groups`` is
    split only if no shard has capacity for it after the larger groups are placed. Documents move
    until an iteration no longer reduces the edge cut by more than the fraction ``min_gain``.

    ``links`` has ``doc_id`` and ``neighbour`` columns. Links are undirected and deduplicated;
    self-loops and links to null or unknown ids are ignored. Every row gets a unique shard and slot
    pair. For a duplicate id, links apply to one row only; the others are treated as unlinked, as
    are rows with a null id. Ties between shards go to the higher shard number, and ties between
    documents are broken by a hash of the id. Empty input returns no rows, and text is never
    inspected. ``docs`` is written to scratch storage once, so pass only the columns you need.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    rows = staged(
        wrap_columns(docs, "doc_id", monotonically_increasing_id().alias("row_no"))
    )
    base_size, remainder = divmod(rows.count(), n_shards)
    capacities = [base_size + (shard < remainder) for shard in range(n_shards)]
    nodes = stage_narrow_table(
        rows.dropna(subset=["doc_id"])
        .groupBy("doc_id")
        .agg(F.min("row_no").alias("row_no"))
    )
    edges = stage_narrow_table(_build_undirected_edges(links, nodes))

    assignments = _propagate_labels(
        stage_narrow_table(_start(edges, capacities)), edges, capacities, min_gain
    )

    node_shards = nodes.join(assignments, "doc_id", "left").withColumn(
        "draw", xxhash64("doc_id")
    )
    all_rows = rows.select("row_no").join(node_shards.drop("doc_id"), "row_no", "left")
    all_rows = all_rows.withColumn("draw", coalesce("draw", xxhash64("row_no", lit(0))))
    sharded = _place_unassigned_rows(
        stage_narrow_table(all_rows), _get_remaining_capacity(assignments, capacities)
    )
    rehashed = stage_narrow_table(sharded.withColumn("draw", xxhash64("draw")))
    slots = _add_rank(rehashed, ["shard"], [], "row_no")
    return unwrap_columns(
        rows.join(slots, "row_no"), shard=col("shard"), slot=col("rank")
    )


def write_shards(sharded: DataFrame, path: str, rows_per_part: int = 100_000) -> None:
    """Write ``assign_shards`` output to a new directory as ``shard=<n>/part=<n>``, sorted by slot.

    Shards are split into parts of consecutive slots so that no task writes an entire shard. If the
    input already has a ``part`` column, it is preserved and the partition column is ``part_``.
    """
    part_col = "part"
    while part_col in map(str.lower, sharded.columns):
        part_col += "_"
    with_part = sharded.withColumn(part_col, floor(col("slot") / rows_per_part))
    ordered = with_part.repartition("shard", part_col).sortWithinPartitions(
        "shard", part_col, "slot"
    )
    ordered.write.partitionBy("shard", part_col).parquet(path)


def _build_undirected_edges(links: DataFrame, nodes: DataFrame) -> DataFrame:
    edges = links.select("doc_id", "neighbour").filter(
        col("doc_id") != col("neighbour")
    )
    edges = staged_edges = stage_narrow_table(edges)
    for endpoint in ("doc_id", "neighbour"):
        ids = nodes.select(col("doc_id").alias(endpoint))
        edges = salted_join(
            edges,
            ids,
            [endpoint],
            "inner",
            left_sources=[staged_edges],
            right_is_unique=True,
        )
    src, dst = col("doc_id"), col("neighbour")
    both_directions = explode_rows(
        {"doc_id": src, "neighbour": dst}, {"doc_id": dst, "neighbour": src}
    )
    return edges.select(both_directions).distinct()


def _start(edges: DataFrame, capacities: Sequence[int]) -> DataFrame:
    """Assign an initial ``shard`` to each linked ``doc_id``, co-locating documents by label.

    For each weight, documents are numbered consecutively by node, and that range is split across
    shards at the weight's cumulative quota boundaries.
    """
    label = least(F.min("neighbour"), "doc_id").alias("label")
    members = stage_narrow_table(edges.groupBy("doc_id").agg(label))
    nodes = stage_narrow_table(members.groupBy("label").agg(count("*").alias("weight")))
    n_nodes = dict(reduce_partitions(nodes.groupBy("weight").count()).collect())
    quota_records = [
        {
            "weight": weight,
            "shards": [s for s, _ in allocations],
            "ends": [*accumulate(n for _, n in allocations)],
        }
        for weight, allocations in compute_weighted_quotas(n_nodes, capacities).items()
    ]
    quotas = inline(from_json(lit(json.dumps(quota_records)), _QUOTAS_SCHEMA))
    quotas = edges.sparkSession.range(1, numPartitions=1).select(quotas)

    nodes = _add_rank(
        nodes.withColumn("draw", xxhash64("label")), ["weight"], [], "label", quotas
    )
    start_offset = (col("rank") * col("weight")).alias("first")
    nodes = stage_narrow_table(nodes.select("label", "shards", "ends", start_offset))
    hashed = members.withColumn("draw", xxhash64("doc_id"))
    quota_index = size(F.filter("ends", lambda end: end <= col("first") + col("rank")))
    shard = col("shards")[quota_index].alias("shard")
    return _add_rank(hashed, ["label"], [], "doc_id", nodes).select("doc_id", shard)


def _propagate_labels(
    assignments: DataFrame, edges: DataFrame, capacities: Sequence[int], min_gain: float
) -> DataFrame:
    """Move documents until two consecutive iterations fail to reduce the edge cut enough.

    Only improving iterations are kept. Two neighbours moving at once would just swap shards, so
    iterations alternate between following neighbours with smaller ids and with larger ids.
    """
    stager = IterationStager()
    proposals, n_cut = _propose_moves(assignments, edges, stager)
    side, next_side, n_failed = "smaller", "larger", 0
    while n_cut and n_failed < 2:
        stager.keep_only(assignments, proposals)
        improving = proposals.select("doc_id", "shard", f"{side}.*").filter(
            col("loss") < 0
        )
        side, next_side, n_failed = next_side, side, n_failed + 1
        if improving.isEmpty():
            continue
        moves = stager.stage(
            _select_moves(improving, _get_remaining_capacity(assignments, capacities))
        )
        if moves.isEmpty():
            continue
        updated = assignments.join(moves, "doc_id", "left")
        updated = stager.stage(
            updated.select("doc_id", coalesce("target", "shard").alias("shard"))
        )
        next_proposals, next_cut = _propose_moves(updated, edges, stager)
        if next_cut < n_cut * (1 - min_gain):
            assignments = updated
            proposals = next_proposals
            n_cut = next_cut
            n_failed = 0
    stager.keep_only(assignments)
    return assignments


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, stager: IterationStager
) -> tuple[DataFrame, int]:
    """Return move proposals for documents with cross-shard neighbours, and their total cut edges.

    ``smaller`` and ``larger`` hold the best ``target`` among the shards of neighbours with smaller
    and larger ids respectively, along with its ``loss``, the change in the number of cut edges.
    """
    neighbour_shards = assignments.select(
        col("doc_id").alias("neighbour"), col("shard").alias("target")
    )
    is_smaller = col("neighbour") < col("doc_id")
    votes = salted_join(
        edges, neighbour_shards, ["neighbour"], "inner", right_is_unique=True
    )
    votes = votes.groupBy("doc_id", "target").agg(
        count("*").alias("n"),
        F.max(is_smaller).alias("smaller"),
        F.max(~is_smaller).alias("larger"),
    )
    is_same_shard = col("target") == col("shard")
    sides = ("smaller", "larger")
    edge_stats = (
        votes.join(assignments, "doc_id")
        .groupBy("doc_id", "shard")
        .agg(
            F.max(when(is_same_shard, col("n")).otherwise(0)).alias("at_home"),
            F.sum(when(~is_same_shard, col("n"))).alias("n_cut"),
            *(
                F.max(when(col(side), struct("n", "target"))).alias(side)
                for side in sides
            ),
        )
    )

    def build_proposal(side: str) -> Column:
        loss = (col("at_home") - col(f"{side}.n")).alias("loss")
        return struct(col(f"{side}.target").alias("target"), loss).alias(side)

    boundary_docs = edge_stats.filter(col("n_cut") > 0)
    proposals = stager.stage(
        boundary_docs.select("doc_id", "shard", "n_cut", *map(build_proposal, sides))
    )
    return proposals, proposals.agg(F.sum("n_cut")).first()[0] or 0


def _select_moves(proposals: DataFrame, remaining_capacity: Sequence[int]) -> DataFrame:
    """Accept all one-for-one swaps between shard pairs, then further moves as capacity allows."""
    shard_pair = ["shard", "target"]
    pair_window = Window.partitionBy(least(*shard_pair), greatest(*shard_pair))
    flows = proposals.groupBy(*shard_pair).agg(count("*").alias("n"))
    flows = flows.withColumn(
        "traded", least("n", F.sum("n").over(pair_window) - col("n"))
    )
    surplus = col("n") - col("traded")
    reserved = coalesce(
        F.sum(surplus).over(preceding_rows_window(["target"], ["shard"])), lit(0)
    )
    available = greatest(
        lit(list(remaining_capacity))[col("target")] - reserved, lit(0)
    )
    quotas = flows.select(
        *shard_pair, (col("traded") + least(surplus, available)).alias("quota")
    )
    hashed = proposals.withColumn("draw", xxhash64("doc_id"))
    ranked = _add_rank(hashed, shard_pair, ["loss"], "doc_id", quotas)
    return ranked.filter(col("rank") < col("quota")).select("doc_id", "target")


def _get_remaining_capacity(
    assignments: DataFrame, capacities: Sequence[int]
) -> list[int]:
    sizes = dict(reduce_partitions(assignments.groupBy("shard").count()).collect())
    return [capacity - sizes.get(shard, 0) for shard, capacity in enumerate(capacities)]


def _place_unassigned_rows(
    rows: DataFrame, remaining_capacity: Sequence[int]
) -> DataFrame:
    """Assign rows that have no shard by filling each shard's remaining capacity in order."""
    unassigned = _add_rank(rows.filter(col("shard").isNull()), [], [], "row_no")
    assigned = unassigned.withColumn(
        "shard", _bisect_right(col("rank"), list(accumulate(remaining_capacity)))
    )
    return rows.filter(col("shard").isNotNull()).unionByName(
        assigned.select(*rows.columns)
    )


def _bisect_right(value: Column, bounds: Sequence[int], offset: int = 0) -> Column:
    """Binary search the sorted ``bounds`` for the index of the first one greater than ``value``."""
    mid = len(bounds) // 2
    if not mid:
        return lit(offset)
    lower = _bisect_right(value, bounds[:mid], offset)
    upper = _bisect_right(value, bounds[mid:], offset + mid)
    return when(value < bounds[mid - 1], lower).otherwise(upper)


def _add_rank(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tiebreaker: str,
    key_attributes: DataFrame | None = None,
) -> DataFrame:
    """Add a zero-based ``rank`` per key, by ``order_by`` and then the uniform 64-bit hash ``draw``.

    Rows are ranked within range buckets of the hash and offset by the sizes of preceding buckets,
    so no task processes an entire key. For the same reason, ``key_attributes`` is joined to the
    buckets rather than directly to the rows.
    """
    bucket_bits = (_BANDS_PER_TASK * get_parallelism(rows.sparkSession)).bit_length()
    bucketed = rows.withColumn("band", shiftright("draw", 64 - bucket_bits))
    bucket_keys = [*keys, *order_by, "band"]
    n_preceding = F.sum("count").over(preceding_rows_window(keys, [*order_by, "band"]))
    offsets = (
        bucketed.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, coalesce(n_preceding, lit(0)).alias("lift"))
    )
    if key_attributes is not None:
        offsets = offsets.join(key_attributes, list(keys))
    local_rank = row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("draw", tiebreaker)
    )
    return bucketed.join(offsets, bucket_keys).withColumn(
        "rank", col("lift") + local_rank - 1
    )

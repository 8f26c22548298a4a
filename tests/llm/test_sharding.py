"""Tests for balanced label propagation: balanced shards, contiguous slots and a small edge cut."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor, when

from crestcast.llm.quotas import compute_weighted_quotas
from crestcast.llm.sharding import assign_shards, link_groups, write_shards
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    collect_sorted,
    edge_case_rows,
    with_conflicting_columns,
)

LINKS_SCHEMA = "doc_id long, neighbour long"


def collect_and_validate_shards(result, n_rows, n_shards):
    """Assert shards are balanced and slots are contiguous; return the shard for each doc_id."""
    rows = result.select("doc_id", "shard", "slot").collect()
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert sum(sizes) == len(rows) == n_rows and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return {row.doc_id: row.shard for row in rows}


def test_small_groups_are_colocated_and_oversized_group_fills_shard(spark, as_if_large):
    group = when(col("id") < 1000, -1).when(col("id") < 1600, floor(col("id") / 4))
    docs = spark.range(3001).select(col("id").alias("doc_id"), group.alias("family"))
    shards = collect_and_validate_shards(
        assign_shards(docs, link_groups(docs, "family"), 8), 3001, 8
    )
    assert max(Counter(shards[doc_id] for doc_id in range(1000)).values()) > 300
    n_colocated = sum(
        len({shards[start + i] for i in range(4)}) == 1
        for start in range(1000, 1600, 4)
    )
    assert n_colocated == 150


@pytest.mark.parametrize("size, n_grouped", [(3, 4800), (100, 3200)])
def test_groups_are_not_split_when_capacity_allows(spark, size, n_grouped):
    group = when(col("id") < n_grouped, col("id") % (n_grouped // size))
    docs = spark.range(4800).select(col("id").alias("doc_id"), group.alias("family"))
    shards = collect_and_validate_shards(
        assign_shards(docs, link_groups(docs, "family")), 4800, 16
    )
    assert all(
        shards[doc_id] == shards[doc_id % (n_grouped // size)]
        for doc_id in range(n_grouped)
    )


@pytest.mark.parametrize(
    "links",
    [
        [(0, 1), (0, 2), (3, 4), (3, 5), (6, 7), (8, 9), (10, 11)],
        [*combinations([0, 2, 4, 6], 2), *combinations([1, 3, 5, 7], 2), (0, 7)],
    ],
    ids=["tight stars", "bridged cliques"],
)
def test_finds_minimum_bisection_of_small_graphs(spark, links):
    docs = spark.range(12).toDF("doc_id")
    shards = collect_and_validate_shards(
        assign_shards(docs, spark.createDataFrame(links, LINKS_SCHEMA), 2), 12, 2
    )
    halves = map(set, combinations(range(12), 6))
    min_cut = min(
        sum((src in half) != (dst in half) for src, dst in links) for half in halves
    )
    assert sum(shards[src] != shards[dst] for src, dst in links) == min_cut


@given(st.lists(st.integers(1, 12)), st.integers(1, 5), st.integers(0, 40))
def test_quotas_allocate_all_rows_within_capacity(weights, n_shards, n_spare):
    base_capacity, remainder = divmod(sum(weights) + n_spare, n_shards)
    capacities = [base_capacity + (shard < remainder) for shard in range(n_shards)]
    for weight, quotas in compute_weighted_quotas(Counter(weights), capacities).items():
        assert sum(n_rows for _, n_rows in quotas) == weight * weights.count(weight)
        for shard, n_rows in quotas:
            capacities[shard] -= n_rows
            assert n_rows % weight == 0 or n_spare < n_shards * weight
    assert min(capacities) >= 0


def test_detects_communities_without_spare_capacity(spark):
    rng = random.Random(0)
    links = [(i, rng.randrange(100) * 4 + i % 4) for i in range(400) for _ in range(6)]
    docs = spark.range(400).toDF("doc_id")
    shards = collect_and_validate_shards(
        assign_shards(docs, spark.createDataFrame(links, LINKS_SCHEMA), 4), 400, 4
    )
    assert sum(shards[src] != shards[dst] for src, dst in links) < 0.35 * len(links)


def test_result_is_independent_of_partitioning(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 40, 2)], LINKS_SCHEMA)
    single_partition_result, multi_partition_result = (
        assign_shards(spark.range(100, numPartitions=n).toDF("doc_id"), links, 3)
        for n in (1, 7)
    )
    assert collect_sorted(single_partition_result, "*") == collect_sorted(
        multi_partition_result, "*"
    )


def test_handles_edge_case_rows_and_links(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    links = spark.createDataFrame(
        [(1, 2), (2, 1), (1, 2), (3, 3), (4, None), (5, 99), (7, 8)], LINKS_SCHEMA
    )
    result = assign_shards(docs, links, 3)
    shards = collect_and_validate_shards(result, len(edge_case_rows()), 3)
    assert shards[1] == shards[2]
    assert_columns_preserved(result, "shard", "slot")


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert assign_shards(empty_df, link_groups(empty_df, "text")).count() == 0


def test_writes_shards_in_parts_of_consecutive_slots(spark, tmp_path):
    assignments = [(i, i % 2, 9 - i // 2) for i in range(20)]
    write_shards(
        spark.createDataFrame(assignments, ["doc_id", "shard", "slot"]),
        f"{tmp_path}/out",
        4,
    )
    files = sorted(tmp_path.glob("out/shard=1/*/*.parquet"))
    slots = [pq.ParquetFile(file).read()["slot"].to_pylist() for file in files]
    assert slots == [[0, 1, 2, 3], [4, 5, 6, 7], [8, 9]]


def test_write_preserves_existing_part_column(spark, tmp_path):
    sharded_df = spark.createDataFrame(
        [(1, "intro", 0, 0)], ["doc_id", "Part", "shard", "slot"]
    )
    write_shards(sharded_df, f"{tmp_path}/out")
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/out"), "Part", "part_") == [
        ("intro", 0)
    ]

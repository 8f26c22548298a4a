"""Compute per-shard row quotas for each node weight, so that few nodes are split across shards.

Only the node count per weight is needed, and n rows have fewer than sqrt(2n) distinct weights.
"""

from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence

# Maps each node weight to its (shard, row count) allocations, in fill order.
Quotas = dict[int, list[tuple[int, int]]]


def compute_weighted_quotas(
    n_nodes: Mapping[int, int], capacities: Sequence[int]
) -> Quotas:
    """Allocate nodes to shards by descending weight: evenly, unless best-fit splits fewer nodes."""
    candidates = (
        _allocate_quotas(n_nodes, capacities, strategy)
        for strategy in (_allocate_evenly, _allocate_best_fit)
    )
    return min(candidates, key=lambda candidate: candidate[1])[0]


def _allocate_quotas(
    n_nodes: Mapping[int, int],
    capacities: Sequence[int],
    strategy: Callable[..., list[int]],
) -> tuple[Quotas, int]:
    """Return the quotas and the number of split nodes, excluding nodes too large for any shard."""
    room = list(capacities)
    quotas = {weight: [] for weight in n_nodes}
    n_unplaced = {}

    def add_quota(weight: int, shard: int, n_rows: int) -> None:
        if n_rows:
            quotas[weight].append((shard, n_rows))
            room[shard] -= n_rows

    def split_across_shards(weight: int, n_rows: int) -> None:
        for shard in sorted(range(len(room)), key=lambda shard: -room[shard]):
            add_quota(weight, shard, n_allocated := min(n_rows, room[shard]))
            n_rows -= n_allocated

    for weight, count in sorted(n_nodes.items(), reverse=True):
        if weight > max(capacities):
            split_across_shards(weight, weight * count)
            continue
        allocation = strategy(room, weight, count)
        for shard, n_assigned in enumerate(allocation):
            add_quota(weight, shard, weight * n_assigned)
        n_unplaced[weight] = count - sum(allocation)
    # Allocate nodes that must be split last, so they fill the capacity left by lighter nodes.
    for weight, count in n_unplaced.items():
        split_across_shards(weight, weight * count)
    return quotas, sum(n_unplaced.values())


def _allocate_evenly(room: Sequence[int], weight: int, count: int) -> list[int]:
    """Return node counts per shard, placing each node in the shard with the most free capacity.

    This worst-fit strategy leaves every shard headroom for later moves.
    """

    def allocate(headroom: int) -> list[int]:
        return [max(free - headroom, 0) // weight for free in room]

    headroom = bisect_left(
        range(max(room) + 1),
        True,
        key=lambda headroom: sum(allocate(headroom)) <= count,
    )
    allocation = allocate(headroom)
    eligible_shards = [
        s for s, n in enumerate(allocate(max(headroom - 1, 0))) if n > allocation[s]
    ]
    for shard in eligible_shards[: count - sum(allocation)]:
        allocation[shard] += 1
    return allocation


def _allocate_best_fit(room: Sequence[int], weight: int, count: int) -> list[int]:
    """Return node counts per shard, placing each node in the fullest shard that can hold it."""
    allocation = [0] * len(room)
    for shard in sorted(range(len(room)), key=room.__getitem__):
        allocation[shard] = min(count, room[shard] // weight)
        count -= allocation[shard]
    return allocation

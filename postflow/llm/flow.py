"""Shard rebalancing as a minimum-cost flow problem, with one or two nodes per shard."""

import math
from collections import defaultdict, deque
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple


class Transfer(NamedTuple):
    """An assignment of ``n_bytes`` from the old shard ``source`` to the new shard ``target``."""

    source: int
    target: int
    n_bytes: int


def plan_min_cost_transfers(
    sizes: Mapping[int, int], capacities: Sequence[int]
) -> list[Transfer]:
    """Assign all bytes of the old shards to new shards within capacity, minimizing data movement.

    A byte that keeps its shard id costs 0, and any other costs 1. Moved bytes are routed through a
    single transshipment node, which avoids an arc per pair of shards. Each old shard's transfer to
    itself is listed before its other transfers.
    """
    total = sum(sizes.values())
    if min(capacities, default=-1) < 0 or sum(capacities) < total:
        raise ValueError(
            f"the capacities must not be negative, and must hold {total} bytes"
        )
    network = FlowNetwork()
    local_arcs = {}
    outbound_arcs = {}
    inbound_arcs = {}
    for shard, size in sorted(sizes.items()):
        network.connect("source", ("old", shard), size, 0)
        local_arcs[shard] = network.connect(("old", shard), ("new", shard), size, 0)
        outbound_arcs[shard] = network.connect(("old", shard), "in transit", size, 1)
    for shard, capacity in enumerate(capacities):
        inbound_arcs[shard] = network.connect("in transit", ("new", shard), capacity, 0)
        network.connect(("new", shard), "sink", capacity, 0)
    network.send_all("source", "sink")

    transfers = [
        Transfer(shard, shard, arc.flow)
        for shard, arc in local_arcs.items()
        if arc.flow
    ]
    demands = deque(
        (shard, arc.flow) for shard, arc in inbound_arcs.items() if arc.flow
    )
    for source, arc in outbound_arcs.items():
        remaining = arc.flow
        while remaining:
            target, demand = demands.popleft()
            transfers.append(Transfer(source, target, min(remaining, demand)))
            if demand > remaining:
                demands.appendleft((target, demand - remaining))
            remaining -= min(remaining, demand)
    return transfers


@dataclass(eq=False, slots=True)
class Arc:
    """An arc with residual capacity ``room``. Its reverse arc, ``twin``, can cancel its flow."""

    head: Hashable
    room: int
    cost: int
    twin: "Arc" = field(init=False, repr=False)

    @property
    def flow(self) -> int:
        return self.twin.room


class FlowNetwork:
    """A min-cost max-flow solver that saturates successive shortest paths."""

    def __init__(self):
        self._arcs: dict[Hashable, list[Arc]] = defaultdict(list)

    def connect(self, tail: Hashable, head: Hashable, capacity: int, cost: int) -> Arc:
        """Add an arc. Its per-unit ``cost`` must be non-negative."""
        forward = Arc(head, capacity, cost)
        backward = Arc(tail, 0, -cost)
        forward.twin, backward.twin = backward, forward
        self._arcs[tail].append(forward)
        self._arcs[head].append(backward)
        return forward

    def send_all(self, source: Hashable, sink: Hashable) -> None:
        """Compute the min-cost max flow from ``source`` to ``sink``, updating the arcs in place."""
        while sink in (distances := self._distances(source)):
            admissible_arcs = {
                node: [
                    arc
                    for arc in self._arcs[node]
                    if _extend_distance(distance, arc) == distances.get(arc.head)
                ]
                for node, distance in distances.items()
            }
            while path := _path(admissible_arcs, source, sink):
                bottleneck = min(arc.room for arc in path)
                for arc in path:
                    arc.room -= bottleneck
                    arc.twin.room += bottleneck

    def _distances(self, source: Hashable) -> dict[Hashable, tuple[int, int]]:
        """Return the minimum (cost, hop count) from ``source`` to each reachable node."""
        distances = {source: (0, 0)}
        queue = deque([source])
        while queue:
            node = queue.popleft()
            for arc in self._arcs[node]:
                new_distance = _extend_distance(distances[node], arc)
                if arc.room and new_distance < distances.get(arc.head, (math.inf, 0)):
                    distances[arc.head] = new_distance
                    queue.append(arc.head)
        return distances


def _extend_distance(distance: tuple[int, int], arc: Arc) -> tuple[int, int]:
    return distance[0] + arc.cost, distance[1] + 1


def _path(
    admissible_arcs: dict[Hashable, list[Arc]], source: Hashable, sink: Hashable
) -> list[Arc]:
    """Find an augmenting path, if any, pruning saturated arcs and dead ends in place."""
    path: list[Arc] = []
    while (node := path[-1].head if path else source) != sink:
        arcs = admissible_arcs[node]
        while arcs and not (
            arcs[-1].room and (arcs[-1].head == sink or admissible_arcs[arcs[-1].head])
        ):
            arcs.pop()
        if arcs:
            path.append(arcs[-1])
        elif path:
            path.pop()
        else:
            break
    return path

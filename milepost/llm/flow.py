"""Minimum-cost flow solver that assigns supplies to receivers with limited capacity (the transportation problem)."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass, field

SOURCE, SINK, HUB = "source", "sink", "hub"

Flow = dict[tuple[int, int], int]


def min_cost_flow(
    supplies: Sequence[int],
    capacities: Sequence[int],
    costs: Sequence[Sequence[int]] | None = None,
) -> Flow:
    """Return the positive flows keyed by (supplier, receiver). All supply is assigned and no capacity is exceeded.

    `costs[i][j]` is a non-negative integer cost per unit. Without costs, the receiver with the supplier's index is
    free and all others cost the same. Those are then routed through a single hub, so the network grows linearly
    rather than quadratically with the number of nodes.
    """
    total = int(sum(supplies))
    if total > sum(capacities):
        raise ValueError(f"capacities of {sum(capacities)} in all cannot hold {total}")
    network = _FlowNetwork()
    suppliers = range(len(supplies))
    receivers = range(len(capacities))
    for supplier in suppliers:
        network.connect(SOURCE, ("from", supplier), int(supplies[supplier]), 0)
    for receiver in receivers:
        network.connect(("to", receiver), SINK, int(capacities[receiver]), 0)

    if costs is None:
        arc_costs = {(index, index): 0 for index in suppliers if index in receivers}
        hub_in_arcs = [
            network.connect(("from", supplier), HUB, total, 1) for supplier in suppliers
        ]
        hub_out_arcs = [
            network.connect(HUB, ("to", receiver), total, 0) for receiver in receivers
        ]
    else:
        arc_costs = {
            (src, dst): int(costs[src][dst]) for src in suppliers for dst in receivers
        }
        hub_in_arcs = hub_out_arcs = []
    direct_arcs = {
        pair: network.connect(("from", pair[0]), ("to", pair[1]), total, cost)
        for pair, cost in arc_costs.items()
    }

    network.saturate()
    return {pair: arc.sent for pair, arc in direct_arcs.items() if arc.sent} | dict(
        _decompose_hub_flow(hub_in_arcs, hub_out_arcs)
    )


@dataclass(slots=True, eq=False)
class _Arc:
    """An arc of the residual graph. Its flow becomes residual capacity (`room`) on the reverse arc (`back`)."""

    head: Hashable
    room: int
    price: int
    back: _Arc = field(init=False, repr=False)

    @property
    def sent(self) -> int:
        return self.back.room


class _FlowNetwork:
    """Successive shortest path solver that augments all paths of equal cost and hop count in one phase."""

    def __init__(self) -> None:
        self._arcs: dict[Hashable, list[_Arc]] = defaultdict(list)

    def connect(self, tail: Hashable, head: Hashable, capacity: int, cost: int) -> _Arc:
        arc = _Arc(head, capacity, cost)
        reverse_arc = _Arc(tail, 0, -cost)
        arc.back, reverse_arc.back = reverse_arc, arc
        self._arcs[tail].append(arc)
        self._arcs[head].append(reverse_arc)
        return arc

    def saturate(self) -> None:
        while SINK in (distances := self._distances()):
            admissible_arcs = {
                node: [
                    arc
                    for arc in self._arcs[node]
                    if distances.get(arc.head) == (cost + arc.price, hops + 1)
                ]
                for node, (cost, hops) in distances.items()
            }
            self._block(admissible_arcs)

    def _distances(self) -> dict[Hashable, tuple[int, int]]:
        """Return the minimum (cost, hop count) from the source to each reachable node, using Bellman-Ford."""
        distances, frontier = {SOURCE: (0, 0)}, [SOURCE]
        while frontier:
            improved = {}
            for node in frontier:
                cost, hops = distances[node]
                for arc in self._arcs[node]:
                    candidate = (cost + arc.price, hops + 1)
                    if arc.room and (
                        arc.head not in distances or candidate < distances[arc.head]
                    ):
                        distances[arc.head] = improved[arc.head] = candidate
            frontier = list(improved)
        return distances

    @staticmethod
    def _block(remaining_arcs: dict[Hashable, list[_Arc]]) -> None:
        """Push a blocking flow through an acyclic subgraph, saturating an arc on every source-to-sink path."""
        path: list[_Arc] = []
        while remaining_arcs[SOURCE]:
            node = path[-1].head if path else SOURCE
            if node == SINK:
                bottleneck = min(arc.room for arc in path)
                for arc in path:
                    arc.room -= bottleneck
                    arc.back.room += bottleneck
                path = []
            elif not remaining_arcs[node]:
                remaining_arcs[path.pop().back.head].pop()
            elif remaining_arcs[node][-1].room:
                path.append(remaining_arcs[node][-1])
            else:
                remaining_arcs[node].pop()


def _decompose_hub_flow(
    hub_in_arcs: list[_Arc], hub_out_arcs: list[_Arc]
) -> Iterator[tuple[tuple[int, int], int]]:
    """Match the hub's inflows to its outflows in order, so that each supplier has few receivers."""
    pending = deque(
        (receiver, arc.sent) for receiver, arc in enumerate(hub_out_arcs) if arc.sent
    )
    for supplier, arc in enumerate(hub_in_arcs):
        remaining = arc.sent
        while remaining:
            receiver, demand = pending.popleft()
            amount = min(remaining, demand)
            yield (supplier, receiver), amount
            remaining -= amount
            if amount < demand:
                pending.appendleft((receiver, demand - amount))

"""Find the minimum-cost edits that make a conversation's roles match ``(s?(ua)+)?``, using bidirectional Dijkstra.

A lattice node is a pair of the number of rows consumed and the role state of the output so far. Each edge is one
edit. A node's outgoing edges have distinct labels, so a label sequence uniquely identifies a path.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from heapq import heappop, heappush
from math import inf
from typing import NamedTuple

# The state is the last role emitted: none yet, system, user or assistant.
OPENING, SYSTEM, USER, ASSISTANT = STATES = range(4)

# A conversation is encoded as one symbol per row: the role's initial or OTHER_ROLE, in upper case if the row is
# truncated, or UNUSABLE if the row must be deleted. END terminates a conversation and resets the state to OPENING.
OTHER_ROLE, UNUSABLE, END = "o", "x", "$"

_ROLE_INITIALS = {SYSTEM: "s", USER: "u", ASSISTANT: "a"}
_NEXT_ROLE = {OPENING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}

type Node = tuple[int, int]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, plus a penalty for retaining a ``truncated`` row. Keeping a row is otherwise free."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "every edit has to cost something, and no row may cost less than nothing"
            )


class Edge(NamedTuple):
    """A transition from state ``before`` to ``after``. ``advance`` is 1 to enter the next layer, or 0 to stay."""

    label: str | int
    before: int
    after: int
    cost: int
    advance: int = 1


@lru_cache(maxsize=1024)
def cheapest_edits(
    symbols: str, entry: int, leaving: int, costs: EditCosts
) -> tuple[Edge, ...] | None:
    """Return the minimum-cost edits from state ``entry`` to state ``leaving``, breaking ties by audit string."""
    return find_min_cost_path(
        [_candidate_edits(symbol, costs) for symbol in symbols], entry, leaving
    )


def find_min_cost_path(
    layers: Sequence[Sequence[Edge]], entry: int, leaving: int
) -> tuple[Edge, ...] | None:
    """Return the shortest path through all layers, or None if there is none. Ties go to the smallest label sequence.

    Both searches continue until the sum of their heap minimums exceeds the best cost. At that point, every shortest
    path runs through nodes settled by the forward search and then through nodes settled by the reverse search.
    """
    source = (0, entry)
    target = (len(layers), leaving)
    forward = _DijkstraSearch(layers, source, backwards=False)
    reverse = _DijkstraSearch(layers, target, backwards=True)
    best_cost = 0 if source == target else inf
    while forward.heap and reverse.heap and forward.top + reverse.top <= best_cost:
        active, other = (
            (forward, reverse)
            if len(forward.settled) <= len(reverse.settled)
            else (reverse, forward)
        )
        for node in active.settle_next():
            best_cost = min(
                best_cost, active.distance[node] + other.distance.get(node, inf)
            )
    if best_cost == inf:
        return None

    # The cost to the target is known from the meeting nodes onward. Backtrack along tight edges to fill in the rest.
    meeting_nodes = [
        node
        for node, cost in forward.distance.items()
        if cost + reverse.distance.get(node, inf) == best_cost
    ]
    cost_to_target = dict(reverse.distance)
    stack = meeting_nodes
    visited = set(meeting_nodes)
    while stack:
        node = stack.pop()
        cost_to_target[node] = best_cost - forward.distance[node]
        for edge, predecessor in reverse.neighbours(node):
            if (
                predecessor not in visited
                and forward.distance.get(predecessor, inf) + edge.cost
                == forward.distance[node]
            ):
                visited.add(predecessor)
                stack.append(predecessor)

    path, node = [], source
    while node != target:
        successors = forward.neighbours(node)
        edge, node = min(
            step
            for step in successors
            if step[0].cost + cost_to_target.get(step[1], inf) == cost_to_target[node]
        )
        path.append(edge)
    return tuple(path)


class _DijkstraSearch:
    """Dijkstra's algorithm from one end of the lattice."""

    def __init__(self, layers: Sequence[Sequence[Edge]], start: Node, backwards: bool):
        self._layers = layers
        self._backwards = backwards
        self.heap = [(0, start)]
        self.distance = {start: 0}
        self.settled: set[Node] = set()

    @property
    def top(self) -> int:
        return self.heap[0][0]

    def neighbours(self, node: Node) -> Iterator[tuple[Edge, Node]]:
        layer, state = node
        if not self._backwards:
            edges = self._edges(layer)
            yield from (
                (edge, (layer + edge.advance, edge.after))
                for edge in edges
                if edge.before == state
            )
            return
        for source_layer in (layer, layer - 1):
            for edge in self._edges(source_layer):
                if edge.after == state and source_layer + edge.advance == layer:
                    yield edge, (source_layer, edge.before)

    def settle_next(self) -> Iterator[Node]:
        """Settle the nearest node, relax its edges, and yield the neighbours whose distance improved."""
        cost, node = heappop(self.heap)
        if node in self.settled:
            return
        self.settled.add(node)
        for edge, neighbour in self.neighbours(node):
            if cost + edge.cost < self.distance.get(neighbour, inf):
                self.distance[neighbour] = cost + edge.cost
                heappush(self.heap, (cost + edge.cost, neighbour))
                yield neighbour

    def _edges(self, layer: int) -> Sequence[Edge]:
        return self._layers[layer] if 0 <= layer < len(self._layers) else ()


@cache
def _candidate_edits(symbol: str, costs: EditCosts) -> tuple[Edge, ...]:
    """Return the edges for one row: insertions before it and edits of the row itself."""
    edges = [
        Edge("I", state, _NEXT_ROLE[state], costs.insert, advance=0) for state in STATES
    ]
    if symbol == END:
        return (*edges, Edge("", OPENING, OPENING, 0), Edge("", ASSISTANT, OPENING, 0))
    edges += [Edge("D", state, state, costs.delete) for state in STATES]
    if symbol != UNUSABLE:
        initial = symbol.lower()
        penalty = costs.truncated if symbol.isupper() else 0
        for state, next_role in _NEXT_ROLE.items():
            is_match = initial == _ROLE_INITIALS[next_role]
            edges.append(
                Edge("K", state, next_role, penalty)
                if is_match
                else Edge("R", state, next_role, costs.rerole + penalty)
            )
        if initial == _ROLE_INITIALS[SYSTEM]:
            edges.append(Edge("K", OPENING, SYSTEM, penalty))
    return tuple(edges)

"""Minimum-cost binary labelling of graph nodes using max-flow/min-cut (Greig et al., 1989)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def find_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut. Ties favour the smallest source side.

    A positive terminal capacity connects the source to a node; a negative one connects the node
    to the sink. An edge ``(u, v, capacity)`` costs its capacity if its endpoints get different labels.
    """
    supply = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in supply]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    on_source_side = [False] * len(supply)
    for start in range(len(supply)):
        while supply[start] > 0 and not on_source_side[start]:
            predecessors, end = _find_augmenting_path(
                start, supply, residual, on_source_side
            )
            if end is None:
                # These nodes can never reach the sink again, so later searches can skip them.
                for node in predecessors:
                    on_source_side[node] = True
                continue
            path, node = [], end
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(supply[start], -supply[end], *(residual[u][v] for u, v in path))
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
            supply[start] -= flow
            supply[end] += flow
    return on_source_side


def _find_augmenting_path(
    start: int,
    supply: list[int],
    residual: list[dict[int, int]],
    on_source_side: list[bool],
) -> tuple[dict[int, int], int | None]:
    """Run a breadth-first search for a node with residual capacity to the sink."""
    predecessors, queue = {start: start}, [start]
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if (
                capacity
                and neighbour not in predecessors
                and not on_source_side[neighbour]
            ):
                predecessors[neighbour] = node
                if supply[neighbour] < 0:
                    return predecessors, neighbour
                queue.append(neighbour)
    return predecessors, None

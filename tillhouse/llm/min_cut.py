"""Minimum-cost binary labelling of the nodes of a small graph, using an s-t minimum cut."""

from collections import deque
from collections.abc import Iterable, Sequence


def find_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a node mask for the smallest source side of a minimum cut, using shortest augmenting paths.

    A positive terminal capacity connects the source to a node; a negative one connects the node to the
    sink. An edge ``(u, v, capacity)`` costs its capacity if its endpoints get different labels.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    while True:
        parents: dict[int, int | None] = {
            node: None for node, remaining in enumerate(excess) if remaining > 0
        }
        queue, sinks = deque(parents), []
        while queue:
            node = queue.popleft()
            for neighbour, capacity in residual[node].items():
                if capacity and neighbour not in parents:
                    parents[neighbour] = node
                    (sinks if excess[neighbour] < 0 else queue).append(neighbour)
        if not sinks:
            return [node in parents for node in range(len(excess))]
        for sink in sinks:
            path, node = [], sink
            while parents[node] is not None:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(
                excess[node],
                -excess[sink],
                *(residual[tail][head] for tail, head in path)
            )
            excess[node] -= flow
            excess[sink] += flow
            for tail, head in path:
                residual[tail][head] -= flow
                residual[head][tail] += flow

"""Optimal binary labelling of graph nodes via a minimum s-t cut (Greig et al., 1989)."""

from collections import deque
from collections.abc import Iterable, Sequence


def find_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut.

    ``terminal_capacities`` holds each node's capacity from the source if positive, or to the sink
    if negative. ``edges`` are undirected ``(u, v, capacity)`` tuples. Ties between minimum cuts go
    to the one with the fewest source-side nodes.

    Each node's supply is pushed along shortest augmenting paths until the maximum flow is reached.
    If a search finds no path, the nodes it visited join the source side and later searches skip them.
    """
    supply = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in supply]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    on_source_side = [False] * len(supply)

    def find_augmenting_path(start: int) -> tuple[int | None, dict[int, int]]:
        parents, queue = {start: start}, deque([start])
        while queue:
            node = queue.popleft()
            for neighbour, residual_capacity in residual[node].items():
                if (
                    residual_capacity
                    and neighbour not in parents
                    and not on_source_side[neighbour]
                ):
                    parents[neighbour] = node
                    if supply[neighbour] < 0:
                        return neighbour, parents
                    queue.append(neighbour)
        return None, parents

    for start in range(len(supply)):
        while supply[start] > 0 and not on_source_side[start]:
            demand_node, parents = find_augmenting_path(start)
            if demand_node is None:
                for node in parents:
                    on_source_side[node] = True
                break
            path, node = [], demand_node
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(
                supply[start], -supply[demand_node], *(residual[a][b] for a, b in path)
            )
            supply[start] -= flow
            supply[demand_node] += flow
            for tail, head in path:
                residual[tail][head] -= flow
                residual[head][tail] += flow
    return on_source_side

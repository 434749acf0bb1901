"""Pure Python reference implementations of the graph algorithms, for small inputs."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator


def build_adjacency(edges: Iterable[tuple]) -> dict:
    """Map each node in the edge list to its set of successors."""
    adjacency = {}
    for src, dst in edges:
        adjacency.setdefault(src, set()).add(dst)
        adjacency.setdefault(dst, set())
    return adjacency


def shortest_hop_counts(adjacency: dict, sources: Iterable) -> dict:
    """Return the shortest path length to each reachable node, counting only paths of at least one hop."""
    hops, frontier, depth = {}, set(sources), 0
    while frontier:
        depth += 1
        frontier = {
            dst for src in frontier for dst in adjacency.get(src, ())
        } - hops.keys()
        hops |= dict.fromkeys(frontier, depth)
    return hops


def page_rank(
    edges: Iterable[tuple], damping: float = 0.85, iterations: int = 20
) -> dict:
    adjacency = build_adjacency(edges)
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not adjacency[node]
        )
        contribs = dict.fromkeys(adjacency, dangling_mass / len(adjacency))
        for node, targets in adjacency.items():
            for target in targets:
                contribs[target] += scores[node] / len(targets)
        scores = {
            node: (1 - damping) / len(adjacency) + damping * contrib
            for node, contrib in contribs.items()
        }
    return scores


def modularity(edges: Iterable[tuple], labels: dict) -> float:
    pairs = {frozenset(edge) for edge in edges if edge[0] != edge[1]}
    volumes = Counter(labels[node] for pair in pairs for node in pair)
    internal_edge_count = sum(labels[a] == labels[b] for a, b in pairs)
    return internal_edge_count / len(pairs) - sum(
        (volume / (2 * len(pairs))) ** 2 for volume in volumes.values()
    )


def enumerate_partitions(nodes: list) -> Iterator[dict]:
    """Yield every set partition of the nodes as a node-to-label mapping."""
    if not nodes:
        yield {}
        return
    for labels in enumerate_partitions(nodes[1:]):
        for label in {*labels.values(), nodes[0]}:
            yield labels | {nodes[0]: label}


def group_nodes_by_label(labels: Iterable[tuple]) -> set[frozenset]:
    """Return the sets of nodes that share a label."""
    nodes_by_label = defaultdict(set)
    for node, label in labels:
        nodes_by_label[label].add(node)
    return set(map(frozenset, nodes_by_label.values()))

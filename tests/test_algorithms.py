import random
from functools import cache
from itertools import combinations

import pytest

from tests import brute_force
from tests.brute_force import (
    enumerate_partitions,
    group_nodes_by_label,
    shortest_hop_counts,
    modularity,
    build_adjacency,
)
from tests.support import assert_same_rows, configured, physical_plan
from tripleweave.algorithms import numbering, propagation
from tripleweave.algorithms.centrality import estimate_reach, page_rank
from tripleweave.algorithms.communities import detect_communities
from tripleweave.algorithms.components import (
    connected_components,
    strongly_connected_components,
)
from tripleweave.algorithms.numbering import NumberedGraph
from tripleweave.algorithms.propagation import depths, hop_counts
from tripleweave.operators.frames import constant_table
from tripleweave.storage.scratch import Saved


def chain_edges(nodes):
    return list(zip(nodes, nodes[1:]))


def random_edges(seed, node_count, edge_count):
    rng = random.Random(seed)
    return sorted(
        {
            (rng.randrange(node_count), rng.randrange(node_count))
            for _ in range(edge_count)
        }
    )


def planted_partition_edges(groups, size, degree, mixing):
    rng = random.Random(1)
    edges = set()
    while len(edges) < groups * size * degree / 2:
        a = rng.randrange(groups * size)
        b = (
            rng.randrange(groups * size)
            if rng.random() < mixing
            else a // size * size + rng.randrange(size)
        )
        edges |= {(min(a, b), max(a, b))} - {(a, a)}
    return sorted(edges)


GRAPHS = {
    "sparse": random_edges(1, 300, 260),
    "tangled": random_edges(2, 80, 130),
    "linked rings": [(node, node // 3 * 3 + (node + 1) % 3) for node in range(30)]
    + chain_edges(range(0, 30, 3)),
    "rings around a ring": [(node, node ^ 1) for node in range(160)]
    + [(n, 0) if n < 80 else (0, n) for n in range(160)],
    "hub": [(0, node) for node in range(100)] + [(node, 0) for node in range(90, 200)],
}


def build_numbered_graph(spark, edges):
    return NumberedGraph(constant_table(spark, edges, "src bigint, dst bigint"))


@pytest.fixture(scope="module", params=GRAPHS)
def case(spark, request):
    edges = GRAPHS[request.param]
    return edges, build_numbered_graph(spark, edges)


def named_groups(graph, labels):
    return group_nodes_by_label(
        graph.named_groups(labels).select("name", "group_name").collect()
    )


def test_node_ids_are_unique_despite_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(numbering, "_hash", lambda name, seed: name % 2 + 2 * seed)
    graph = build_numbered_graph(spark, chain_edges(range(5)))
    assert graph.node_count == 5
    assert_same_rows(graph.with_names(graph.edges, "src", "dst"), chain_edges(range(5)))


def test_connected_components(case):
    edges, graph = case
    neighbours = build_adjacency(edges + [edge[::-1] for edge in edges])
    expected = {
        frozenset(shortest_hop_counts(neighbours, [node])) for node in neighbours
    }
    assert named_groups(graph, connected_components(graph.edges)) == expected


def test_long_chain_is_a_single_component(spark):
    graph = build_numbered_graph(spark, chain_edges(range(5_000)))
    assert named_groups(graph, connected_components(graph.edges)) == {
        frozenset(range(5_000))
    }


def test_strongly_connected_components(case):
    edges, graph = case
    successors = build_adjacency(edges)
    reachable = {
        node: {node, *shortest_hop_counts(successors, [node])} for node in successors
    }
    expected = {
        frozenset(other for other in reachable[node] if node in reachable[other])
        for node in reachable
    }
    assert named_groups(graph, strongly_connected_components(graph.edges)) == expected


@pytest.mark.parametrize("iterations", [1, 20])
def test_page_rank_matches_reference_power_iteration(case, iterations):
    edges, graph = case
    expected = brute_force.page_rank(edges, iterations=iterations)
    assert dict(page_rank(graph, iterations=iterations).collect()) == pytest.approx(
        expected, rel=1e-11
    )


def test_estimate_reach_is_exact_for_small_cardinalities(case):
    edges, graph = case
    successors = build_adjacency(edges)
    expected = [
        (node, len(shortest_hop_counts(successors, [node]).keys() - {node}))
        for node in successors
    ]
    assert_same_rows(graph.with_names(estimate_reach(graph), "node"), expected)


def test_estimate_reach_above_sketch_size_converges_within_tolerance_on_cycle(spark):
    graph = build_numbered_graph(
        spark,
        chain_edges([-1, -2, -3, -1])
        + [(-1 - leaf % 3, leaf) for leaf in range(12_000)],
    )
    reach = dict(
        graph.with_names(estimate_reach(graph), "node").filter("reach != 0").collect()
    )
    assert reach == pytest.approx(dict.fromkeys([-1, -2, -3], 12_002), rel=0.1)


def test_traversal_has_no_depth_limit_and_bounded_write_amplification(
    spark, monkeypatch
):
    checkpoints = []

    def record_checkpoint(*args, **metrics):
        checkpoints.append(Saved(*args, **metrics))
        return checkpoints[-1]

    monkeypatch.setattr(propagation, "Saved", record_checkpoint)
    edges_df = constant_table(spark, chain_edges([*range(110), 0]), "src int, dst int")
    hops_df = hop_counts(edges_df, constant_table(spark, [(0,)], "node int"))
    assert_same_rows(hops_df, [(hops % 110, hops) for hops in range(1, 111)])
    assert (
        len(checkpoints) > 15
        and sum(checkpoint.count for checkpoint in checkpoints) < 2.5 * 110
    )


def test_single_hop_fallback_for_large_state_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(propagation, "STRIDE_BYTES", 1)
    successors = build_adjacency(GRAPHS["tangled"])
    edges_df = constant_table(spark, GRAPHS["tangled"], "src int, dst int")
    assert_same_rows(
        hop_counts(
            edges_df, edges_df.selectExpr("src AS start", "src AS node"), by=["start"]
        ),
        [
            (start, *node_hops)
            for start in successors
            for node_hops in shortest_hop_counts(successors, [start]).items()
        ],
    )


def test_large_state_reaggregates_only_affected_rows(spark, monkeypatch):
    original_touched = propagation._touched
    affected_counts = []

    def record_affected_count(*args):
        affected_df = original_touched(*args)
        affected_counts.append(affected_df.count())
        return affected_df

    monkeypatch.setattr(propagation, "REGROUP_BYTES", 0)
    monkeypatch.setattr(propagation, "_touched", record_affected_count)
    edges_df = constant_table(spark, chain_edges([*range(30), 0]), "src int, dst int")
    hops_df = hop_counts(
        edges_df, constant_table(spark, [(None, 0)], "walk int, node int"), by=["walk"]
    )
    assert_same_rows(hops_df, [(None, hops % 30, hops) for hops in range(1, 31)])
    assert len(affected_counts) > 2 and 0 < sum(affected_counts) <= propagation.STRIDE


def test_traversal_tolerates_executor_loss_between_steps(spark, monkeypatch):
    def save_and_drop_shuffle_outputs(*args, **metrics):
        checkpoint = Saved(*args, **metrics)
        spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().removeOutputsOnHost(
            host
        )
        assert not spark._jsc.getPersistentRDDs() and "Exchange" not in physical_plan(
            checkpoint.rows
        )
        return checkpoint

    host = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .blockManagerId()
        .host()
    )
    monkeypatch.setattr(propagation, "Saved", save_and_drop_shuffle_outputs)
    edges_df = constant_table(spark, chain_edges(range(12)), "src int, dst int")
    assert_same_rows(depths(edges_df), [(node, node) for node in range(12)])


def test_depth_is_longest_path_from_a_root(spark):
    edges = [edge for edge in random_edges(3, 60, 300) if edge[0] < edge[1]]
    predecessors = build_adjacency(edge[::-1] for edge in edges)

    @cache
    def depth(node):
        return 1 + max(map(depth, predecessors[node]), default=-1)

    assert_same_rows(
        depths(constant_table(spark, edges, "src int, dst int")),
        [(n, depth(n)) for n in predecessors],
    )


@pytest.mark.parametrize(
    ("groups", "size", "degree", "mixing"),
    [(20, 30, 8, 0.2), (4, 100, 20, 0.3), (2, 200, 8, 0.1)],
)
def test_community_modularity_is_close_to_planted_partition(
    spark, groups, size, degree, mixing
):
    edges = planted_partition_edges(groups, size, degree, mixing)
    graph = build_numbered_graph(spark, edges)
    detected = dict(graph.with_names(detect_communities(graph), "node").collect())
    assert (
        modularity(edges, detected)
        > modularity(edges, {node: node // size for node in detected}) - 0.1
    )


@pytest.mark.parametrize(("seed", "size"), [(1, 1), (2, 9), (3, 14)])
def test_community_modularity_is_near_optimal_on_small_graphs(spark, seed, size):
    edges = random.Random(seed).sample(list(combinations(range(9), 2)), size)
    graph = build_numbered_graph(spark, edges)
    detected = dict(graph.with_names(detect_communities(graph), "node").collect())
    assert (
        modularity(edges, detected)
        >= max(
            modularity(edges, labels) for labels in enumerate_partitions(list(detected))
        )
        - 0.1
    )


def test_communities_do_not_depend_on_order_or_partitioning(spark):
    edges = planted_partition_edges(6, 20, 4, 0.1)
    graph = build_numbered_graph(spark, edges)
    baseline = named_groups(graph, detect_communities(graph))
    with configured(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "3"},
    ):
        graph = build_numbered_graph(spark, edges[::-1])
        assert named_groups(graph, detect_communities(graph)) == baseline

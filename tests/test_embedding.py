import numpy as np
import pytest

from tests.support import configured
from tripleweave.algorithms import embedding
from tripleweave.algorithms.embedding import embed_nodes
from tripleweave.algorithms.numbering import NumberedGraph
from tripleweave.operators.frames import constant_table


def l2_normalize(vectors):
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-15)


@pytest.mark.parametrize(("block_links", "iterations"), [(1000, 2), (20, 2), (20, 0)])
def test_embeddings_match_matrix_products_with_high_degree_nodes(
    spark, monkeypatch, block_links, iterations
):
    monkeypatch.setattr(embedding, "BLOCK_LINKS", block_links)
    edges = [
        (f"q{n}", target)
        for n in range(30)
        for target in ("hub", f"t{n % 7}", f"t{n % 5}")
    ]
    edges += [("wide", f"t{n}") for n in range(25)] + [
        ("q0", "wide"),
        ("alone", "alone"),
    ]
    graph = NumberedGraph(constant_table(spark, edges, "src string, dst string"))
    signs = dict(
        graph.nodes.selectExpr(
            "name", "transform(sequence(0, 7), n -> sign(xxhash64(node, n)))"
        ).collect()
    )
    names = list(signs)
    initial_vectors = l2_normalize(np.array(list(signs.values())))
    adjacency = np.zeros((len(names), len(names)))
    for src, dst in edges:
        adjacency[[names.index(src), names.index(dst)], names.index(dst)] = src != dst
    expected = l2_normalize(adjacency @ initial_vectors)
    for _ in range(iterations):
        expected = l2_normalize(adjacency @ l2_normalize(adjacency.T @ expected))
    expected[names.index("alone")] = initial_vectors[names.index("alone")]

    rows = sorted(
        embed_nodes(graph, 8, iterations).collect(),
        key=lambda row: names.index(row.name),
    )
    assert [row.name for row in rows] == names
    np.testing.assert_allclose([row.embedding for row in rows], expected, atol=1e-6)


def shuffled_bytes(plan):
    if plan.nodeName() == "AdaptiveSparkPlan":
        return shuffled_bytes(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return shuffled_bytes(plan.plan())
    node_bytes = (
        plan.metrics().apply("shuffleBytesWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return node_bytes + sum(
        shuffled_bytes(plan.children().apply(i)) for i in range(plan.children().size())
    )


def test_vectors_are_not_shuffled_per_edge(spark):
    edges_df = spark.range(200_000).selectExpr(
        "'q' || (id DIV 20) AS src", "'t' || pmod(xxhash64(id), 200) AS dst"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, settings):
        embeddings_df = embed_nodes(NumberedGraph(edges_df))
        assert len(embeddings_df.collect()) == 10_200
    assert (
        0
        < shuffled_bytes(embeddings_df._jdf.queryExecution().executedPlan())
        < 64 * edges_df.count()
    )

"""Node embeddings and link prediction evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    expr,
    lit,
    pmod,
    signum,
    when,
    xxhash64,
)

from tripleweave.algorithms.embedding import embed_nodes, similarity
from tripleweave.algorithms.numbering import NumberedGraph
from tripleweave.functions.iri import RDF_TYPE
from tripleweave.operators.joins import skew_join
from tripleweave.operators.ranking import rank_per_key
from tripleweave.plans.inputs import GraphInput, open_graph
from tripleweave.storage.scratch import materialize


def graph_embeddings(
    spark: SparkSession, source: GraphInput, dimensions: int = 32, iterations: int = 2
) -> DataFrame:
    """Learn an embedding for every node from the links, to find related assets and predict missing links.

    Returns ``node_iri, kind, embedding``. Vectors have unit length, so dot product equals cosine similarity.
    """
    graph = open_graph(spark, source)
    self_loops = graph.rows([RDF_TYPE]).select("s", "s")
    edges = (
        graph.links(repeats=True).selectExpr("s AS src", "o AS dst").union(self_loops)
    )
    vectors = embed_nodes(NumberedGraph(edges, repeatable=True), dimensions, iterations)
    return vectors.select(
        col("name").alias("node_iri"),
        graph.ns.kind_of("name").alias("kind"),
        "embedding",
    )


def related_nodes(
    embeddings: DataFrame, node_iri: str, kind: str = "table", count: int = 10
) -> DataFrame:
    """Return the ``count`` other nodes of ``kind`` most similar to ``node_iri``, using stored ``embeddings``."""
    node = embeddings.filter(col("node_iri") == node_iri).first()
    if node is None:
        raise KeyError(f"{node_iri} has no embedding")
    return (
        embeddings.filter((col("kind") == kind) & (col("node_iri") != node_iri))
        .select(
            "node_iri", similarity("embedding", lit(node.embedding)).alias("similarity")
        )
        .orderBy(desc("similarity"), "node_iri")
        .limit(count)
    )


def embedding_link_accuracy(
    spark: SparkSession,
    source: GraphInput,
    dimensions: int = 32,
    iterations: int = 2,
    test_fraction: float = 0.1,
) -> DataFrame:
    """Evaluate how well the embeddings predict missing links for each predicate.

    Embeddings are trained with ``test_fraction`` of the links held out. Each held-out link is compared with
    a negative sample: a random target of the same predicate that the subject does not link to. Returns ``p``,
    the number of ``comparisons`` and ``auc``, the fraction in which the true target is more similar to the
    subject; 0.5 is the random baseline.
    """
    is_test = pmod(xxhash64("s", "o"), lit(10_000)) < test_fraction * 10_000
    links = (
        open_graph(spark, source)
        .links(repeats=True)
        .withColumn("draw", when(is_test, xxhash64("o", "s")))
    )
    graph = NumberedGraph(
        links.selectExpr("s AS src", "o AS dst", "p", "draw"), repeatable=True
    )
    train_edges = graph.edges.filter("draw IS NULL")
    samples = materialize(
        _with_negative_samples(
            graph, train_edges, graph.edges.filter("draw IS NOT NULL").distinct()
        )
    )

    # Nodes that appear only in held-out links get no embedding, so they are excluded from the evaluation.
    test_nodes = samples.selectExpr(
        "explode(array(src, dst, decoy)) AS node", "true AS is_tried"
    )
    train_nodes = train_edges.selectExpr("explode(array(src, dst))", "false")
    node_flags = (
        test_nodes.union(train_nodes)
        .groupBy("node")
        .agg(expr("any(is_tried) AND any(NOT is_tried) AS is_both"))
    )
    train_graph = graph.part(
        train_edges, node_flags.filter("is_both").selectExpr("node", "node AS name")
    )
    vectors = embed_nodes(train_graph, dimensions, iterations)

    for node_col in ("dst", "decoy", "src"):
        samples = skew_join(
            samples, vectors.toDF(node_col, f"{node_col}_vector"), node_col
        )
    margin = similarity("src_vector", "dst_vector") - similarity(
        "src_vector", "decoy_vector"
    )
    return samples.groupBy("p").agg(
        F.count("*").alias("comparisons"), avg((signum(margin) + 1) / 2).alias("auc")
    )


def _with_negative_samples(
    graph: NumberedGraph, train_edges: DataFrame, test_edges: DataFrame
) -> DataFrame:
    """Pair each test edge with a negative sample, selected by ``draw`` from its predicate's training targets.

    Returns ``p, src, dst, decoy``. Drops edges whose ``src`` already links to the sampled target.
    """
    targets = (
        train_edges.select("p", "dst")
        .distinct()
        .selectExpr("p", "dst AS decoy", "dst AS name")
    )
    targets = rank_per_key(graph.with_names(targets, "name"), "p", ["name"]).drop(
        "name"
    )
    samples = skew_join(test_edges, targets.groupBy("p").count(), "p")
    samples = skew_join(
        samples.withColumn("place", expr("pmod(draw, count) + 1")),
        targets,
        ["p", "place"],
    )
    samples = samples.join(
        graph.edges.selectExpr("src", "dst AS decoy"), ["src", "decoy"], "left_anti"
    )
    return samples.select("p", "src", "dst", "decoy")

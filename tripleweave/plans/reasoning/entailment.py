"""Jobs that infer triples from the graph using the platform ontology. All jobs return distinct triples."""

from pyspark.sql import DataFrame, SparkSession

from tripleweave.ontology import platform_ontology
from tripleweave.operators import inference
from tripleweave.plans.inputs import GraphInput, open_graph
from tripleweave.storage.tables import (
    SPLIT_BYTES,
    estimate_range_partitions,
    save_table,
    small_tasks,
)


def infer_superproperties(spark: SparkSession, source: GraphInput) -> DataFrame:
    """Infer superproperty triples, so that a single pattern matches any name, email or access predicate."""
    graph = open_graph(spark, source)
    return inference.superproperty_triples(graph, platform_ontology(graph.ns))


def infer_domain_types(spark: SparkSession, source: GraphInput) -> DataFrame:
    """Infer subject types from predicate domains, which is how notebooks get a class. Adds ``is_new``."""
    graph = open_graph(spark, source)
    return inference.domain_types(graph, platform_ontology(graph.ns))


def infer_range_types(spark: SparkSession, source: GraphInput) -> DataFrame:
    """Infer object types from predicate ranges, even for nodes not listed in any source. Adds ``is_new``."""
    graph = open_graph(spark, source)
    return inference.range_types(graph, platform_ontology(graph.ns))


def infer_superclass_types(spark: SparkSession, source: GraphInput) -> DataFrame:
    """Infer each node's superclass types, so that a single pattern matches all compute or all securables."""
    graph = open_graph(spark, source)
    return inference.superclass_types(graph, platform_ontology(graph.ns))


def entail_graph(
    spark: SparkSession,
    source: GraphInput,
    output: str | None = None,
    table: str = "triples_entailed",
) -> DataFrame:
    """Save all asserted and inferred triples, clustered by ``s, p, o``; ``is_new`` flags the inferred ones."""
    graph = open_graph(spark, source)
    # Spark sizes tasks by compressed bytes and cannot account for the row fan-out from ancestors before the sort.
    num_partitions = estimate_range_partitions(spark, graph.source_bytes())
    repartitioned_graph = graph.with_large_files_spread(SPLIT_BYTES)
    entailed = inference.entail(
        repartitioned_graph,
        platform_ontology(graph.ns),
        clustered=True,
        ranges=num_partitions,
    )
    with small_tasks(spark):
        return save_table(
            entailed, table, output, "The platform's metadata and what it implies"
        )

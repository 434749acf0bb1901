"""Structural analysis of the table-to-table lineage graph, ignoring event times and actors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from tripleweave.algorithms.centrality import estimate_reach, page_rank
from tripleweave.algorithms.communities import detect_communities
from tripleweave.algorithms.components import (
    connected_components,
    strongly_connected_components,
)
from tripleweave.algorithms.edges import join_endpoint_labels, reverse_edges
from tripleweave.algorithms.numbering import NumberedGraph
from tripleweave.algorithms.propagation import depths
from tripleweave.operators.joins import skew_join
from tripleweave.plans.inputs import SourceInput
from tripleweave.plans.lineage.records import get_lineage_edges
from tripleweave.sources import open_sources
from tripleweave.storage.scratch import Saved


def lineage_components(spark: SparkSession, source: SourceInput) -> DataFrame:
    """Group tables into connected components, which can be migrated or retired independently.

    Returns ``table_iri``, ``component_iri`` (the smallest IRI in the component) and ``component_size``.
    """
    graph = NumberedGraph(get_lineage_edges(open_sources(spark, source)))
    components = graph.named_groups(connected_components(graph.edges))
    return components.drop("node").toDF("table_iri", "component_iri", "component_size")


def find_lineage_cycles(spark: SparkSession, source: SourceInput) -> DataFrame:
    """Find tables with direct or transitive circular dependencies, including self-loops.

    Returns ``table_iri``, ``group_iri`` (the smallest IRI in the group), ``group_size`` and ``feeds_itself``.
    """
    graph = NumberedGraph(get_lineage_edges(open_sources(spark, source)))
    self_loops = graph.edges.filter("src = dst").selectExpr(
        "src AS node", "true AS feeds_itself"
    )
    return (
        graph.named_groups(strongly_connected_components(graph.edges))
        .join(self_loops, "node", "left")
        .fillna(False)
        .filter("group_size > 1 OR feeds_itself")
        .selectExpr(
            "name AS table_iri", "group_name AS group_iri", "group_size", "feeds_itself"
        )
    )


def compute_lineage_rebuild_levels(
    spark: SparkSession, source: SourceInput
) -> DataFrame:
    """Assign topological levels for a backfill, so that each table is rebuilt after its upstream tables.

    Tables in the same cycle share a level. Returns ``table_iri`` and its zero-based level as ``wave``.
    """
    graph = NumberedGraph(get_lineage_edges(open_sources(spark, source)))
    scc_labels = strongly_connected_components(graph.edges)
    condensed_edges = Saved(
        join_endpoint_labels(graph.edges, scc_labels, "left")
        .selectExpr(
            "coalesce(src_label, src) AS src", "coalesce(dst_label, dst) AS dst"
        )
        .filter("src != dst")
        .distinct()
    )
    levels = depths(condensed_edges.rows)
    condensed_edges.release()
    table_components = graph.nodes.join(scc_labels, "node", "left").selectExpr(
        "name AS table_iri", "coalesce(label, node) AS node"
    )
    return skew_join(table_components, levels, "node", "left").select(
        "table_iri", zeroifnull("depth").alias("wave")
    )


def compute_table_importance(
    spark: SparkSession,
    source: SourceInput,
    damping: float = 0.85,
    iterations: int = 20,
) -> DataFrame:
    """Score table importance with PageRank on the reversed lineage graph, excluding self-loops.

    Returns ``table_iri, score``; the scores sum to 1.
    """
    graph = NumberedGraph(
        reverse_edges(get_lineage_edges(open_sources(spark, source))).filter(
            "src != dst"
        )
    )
    return page_rank(graph, damping, iterations).toDF("table_iri", "score")


def detect_lineage_communities(spark: SparkSession, source: SourceInput) -> DataFrame:
    """Suggest data domains by detecting densely connected communities in the undirected lineage graph.

    Returns ``table_iri``, ``community_iri`` (the smallest IRI in the community) and ``community_size``.
    """
    undirected_edges = get_lineage_edges(open_sources(spark, source)).selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    )
    graph = NumberedGraph(undirected_edges.filter("src != dst").distinct())
    communities = graph.named_groups(detect_communities(graph))
    return communities.drop("node").toDF("table_iri", "community_iri", "community_size")


def approx_downstream_reach(spark: SparkSession, source: SourceInput) -> DataFrame:
    """Estimate how many other tables depend on each table, directly or transitively.

    Returns ``table_iri``, the exact ``direct_targets`` count and ``reach_estimate``, which is exact up to
    about 2,000 and has a standard error of 2% above that.
    """
    graph = NumberedGraph(get_lineage_edges(open_sources(spark, source)))
    out_degrees = (
        graph.edges.filter("src != dst").groupBy(col("src").alias("node")).count()
    )
    return (
        graph.nodes.join(estimate_reach(graph), "node")
        .join(out_degrees, "node", "left")
        .selectExpr(
            "name AS table_iri",
            "zeroifnull(count) AS direct_targets",
            "greatest(reach, count) AS reach_estimate",
        )
    )

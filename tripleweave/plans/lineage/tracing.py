"""Multi-hop lineage traversal for impact analysis and provenance."""

import typing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tripleweave.algorithms.edges import reverse_edges
from tripleweave.algorithms.numbering import NumberedGraph
from tripleweave.algorithms.propagation import (
    earliest_arrivals,
    hop_counts,
    shortest_paths,
)
from tripleweave.functions.text import timestamp_ntz_literal
from tripleweave.operators.graph import Graph
from tripleweave.operators.joins import skew_join
from tripleweave.operators.patterns import Literal, match
from tripleweave.plans.inputs import GraphInput, SourceInput, open_graph
from tripleweave.plans.lineage.records import get_lineage_edges, get_tables_by_type
from tripleweave.plans.mappings.definitions import READ_PREDICATES, WRITE_PREDICATES
from tripleweave.sources import open_sources
from tripleweave.storage.scratch import Saved, materialize

Direction = typing.Literal["downstream", "upstream"]

# Actors that write at most this many tables are collapsed into direct table-to-table edges.
MAX_WRITES_FOR_DIRECT_EDGES = 8


def trace_lineage(
    graph: Graph,
    starts: DataFrame,
    direction: Direction,
    max_hops: int | None = None,
    per_start: bool = False,
) -> DataFrame:
    """Traverse table-to-reader and writer-to-table edges from ``starts``, a single-column DataFrame of IRIs.

    Returns each reachable ``node`` with its minimum ``hops``, grouped by ``start`` if ``per_start`` is set.

    Nearly all nodes are one-off statements, so the traversal runs on the much smaller table graph.
    Actors are then attached to the visited tables in a single final join.
    """
    if direction not in typing.get_args(Direction):
        raise ValueError(f"direction must be downstream or upstream, not {direction!r}")
    group_cols = ["start"] if per_start else []
    starts = materialize(starts.toDF("node").distinct())
    reads = graph.rows(READ_PREDICATES).selectExpr("o AS table", "s AS actor")
    writes = materialize(
        graph.rows(WRITE_PREDICATES).selectExpr("o AS table", "s AS actor").distinct()
    )

    flow_edges = _build_data_flow_edges(reads, writes, starts.toDF("actor"))
    flow_graph = NumberedGraph(
        flow_edges if direction == "downstream" else reverse_edges(flow_edges)
    )
    start_ids = skew_join(flow_graph.nodes, starts.toDF("name"), "name").withColumn(
        "start", col("node")
    )
    reached = flow_graph.with_names(
        hop_counts(flow_graph.edges, start_ids, group_cols, max_hops, col("length")),
        *group_cols,
        "node",
    )
    visited = Saved(
        reached.union(
            starts.selectExpr("node AS start", "node", "0 AS hops").select(
                *reached.columns
            )
        )
    )

    actor_edges = (reads if direction == "downstream" else writes).toDF("node", "actor")
    actors = skew_join(actor_edges, visited.broadcast_if_small(), "node").selectExpr(
        *group_cols, "actor", "hops + 1"
    )
    distances = (
        visited.rows.filter("hops > 0")
        .union(actors)
        .groupBy(*group_cols, "node")
        .agg(F.min("hops").alias("hops"))
    )
    return distances if max_hops is None else distances.filter(col("hops") <= max_hops)


def _build_data_flow_edges(
    reads: DataFrame, writes: DataFrame, starts: DataFrame
) -> DataFrame:
    """Build downstream ``src, dst`` edges, each weighted by the number of hops it represents (``length``).

    High fan-out actors remain intermediate nodes, since joining their reads to their writes would be
    quadratic. Actors in ``starts`` also remain nodes.
    """
    high_fanout_actors = (
        writes.groupBy("actor")
        .count()
        .filter(col("count") > MAX_WRITES_FOR_DIRECT_EDGES)
        .select("actor")
    )
    retained_actors = high_fanout_actors.union(starts).distinct()
    collapsed_writes = skew_join(
        writes, retained_actors, "actor", "left_anti"
    ).selectExpr("actor", "table AS dst", "2 AS length")
    actor_targets = Saved(
        collapsed_writes.union(retained_actors.selectExpr("actor", "actor", "1"))
    )
    table_edges = skew_join(
        reads, actor_targets.broadcast_if_small(), "actor"
    ).selectExpr("table AS src", "dst", "length")
    actor_edges = skew_join(writes, retained_actors, "actor", "left_semi").selectExpr(
        "actor", "table", "1"
    )
    return table_edges.union(actor_edges).distinct()


def trace_downstream(
    spark: SparkSession,
    source: GraphInput,
    starts: DataFrame | str = "FOREIGN",
    direction: Direction = "downstream",
    max_hops: int | None = None,
) -> DataFrame:
    """Find every table, notebook, statement and flow that a change to any of ``starts`` could affect.

    ``starts`` is a single-column DataFrame of IRIs or a table type. Returns ``node_iri, kind, hops``.
    """
    graph = open_graph(spark, source)
    reached = trace_lineage(
        graph, _resolve_start_nodes(graph, starts), direction, max_hops
    )
    return reached.select(
        col("node").alias("node_iri"), graph.ns.kind_of("node").alias("kind"), "hops"
    )


def trace_upstream(
    spark: SparkSession,
    source: GraphInput,
    starts: DataFrame | str = "MATERIALIZED_VIEW",
    direction: Direction = "upstream",
    max_hops: int | None = None,
) -> DataFrame:
    """Find all upstream actors and tables, separately for each node in ``starts``.

    ``starts`` is a single-column DataFrame of IRIs or a table type. Returns ``start_iri, node_iri, hops``.
    """
    graph = open_graph(spark, source)
    reached = trace_lineage(
        graph, _resolve_start_nodes(graph, starts), direction, max_hops, per_start=True
    )
    return reached.toDF("start_iri", "node_iri", "hops")


def trace_in_time_order(
    spark: SparkSession,
    source: SourceInput,
    incident_time: str = "2026-02-01 00:00:00",
    table_type: str = "FOREIGN",
) -> DataFrame:
    """Find tables potentially affected by bad data that entered ``table_type`` tables at ``incident_time``.

    A lineage event propagates bad data only if its source table was affected at or before the event time.
    Returns ``table_iri`` and ``affected_at``, the earliest time the table could have been affected.
    """
    sources = open_sources(spark, source)
    incident_ts = timestamp_ntz_literal(incident_time)
    post_incident_edges = get_lineage_edges(sources, "event_time").filter(
        col("event_time") >= incident_ts
    )
    graph = NumberedGraph(
        post_incident_edges.withColumnRenamed("event_time", "time").filter("src != dst")
    )
    starts = materialize(get_tables_by_type(sources, table_type)).withColumn(
        "time", incident_ts
    )
    start_ids = skew_join(graph.nodes, starts.toDF("name", "time"), "name").drop("name")
    # Drop edges into start nodes, which already have the earliest possible affected time.
    edges = Saved(
        skew_join(graph.edges, start_ids.selectExpr("node AS dst"), "dst", "left_anti")
    )
    arrivals = earliest_arrivals(edges.rows, start_ids).join(
        start_ids, "node", "left_anti"
    )
    edges.release()
    return starts.union(graph.with_names(arrivals, "node")).toDF(
        "table_iri", "affected_at"
    )


def find_lineage_shortest_paths(
    spark: SparkSession, source: SourceInput, table_type: str = "FOREIGN"
) -> DataFrame:
    """Find one shortest lineage path from the ``table_type`` tables to each downstream table.

    Returns ``table_iri, hops, table_path``.
    """
    sources = open_sources(spark, source)
    edges = Saved(get_lineage_edges(sources))
    paths = shortest_paths(edges.rows, get_tables_by_type(sources, table_type))
    edges.release()
    return paths.filter("hops > 0").toDF("table_iri", "hops", "table_path")


def _resolve_start_nodes(graph: Graph, starts: DataFrame | str) -> DataFrame:
    return (
        match(graph, ("?node", "tableType", Literal(starts)))
        if isinstance(starts, str)
        else starts
    )

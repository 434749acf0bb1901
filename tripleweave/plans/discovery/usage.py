"""Usage reports for catalogs, tables and compute."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, lit

from tripleweave.operators.joins import never_broadcast
from tripleweave.operators.patterns import (
    A,
    ANY,
    Inverse,
    Position,
    describe,
    exists,
    follow_path,
    join,
    match,
)
from tripleweave.operators.ranking import top_per_key
from tripleweave.operators.similarity import find_cooccurring_pairs
from tripleweave.plans.discovery.browse import TABLE_HIERARCHY
from tripleweave.plans.inputs import GraphInput, open_graph
from tripleweave.plans.mappings.definitions import READ_PREDICATES, WRITE_PREDICATES

_STATEMENT_TABLES = ("queryReadTable", "queryWriteTable")

USER_TO_CATALOG: Sequence[Position | Inverse] = (
    Inverse("executedBy"),
    _STATEMENT_TABLES,
    "tableInSchema",
    "inCatalog",
)


def catalog_read_usage(spark: SparkSession, source: GraphInput) -> DataFrame:
    """Count the distinct users, statements and tables involved in reads of each catalog.

    Only includes statements of saved queries with a known user, and only listed tables, schemas and
    catalogs. Returns ``catalog_iri, catalog_name, user_count, query_count, table_count``.
    """
    graph = open_graph(spark, source)
    query_users = never_broadcast(
        match(graph, ("?query", "executedBy", "?user"), repeats=True)
    )
    reads = join(
        match(graph, ("?query", "queryReadTable", "?table_iri"), repeats=True),
        query_users,
    )
    table_catalogs = match(
        graph, *TABLE_HIERARCHY, ("?catalog_iri", "catalogName", "?catalog_name")
    )
    return (
        join(reads, table_catalogs)
        .groupBy("catalog_iri", "catalog_name")
        .agg(
            count_distinct("user").alias("user_count"),
            count_distinct("query").alias("query_count"),
            count_distinct("table_iri").alias("table_count"),
        )
    )


def path_user_catalogs(
    spark: SparkSession,
    source: GraphInput,
    steps: Sequence[Position | Inverse] = USER_TO_CATALOG,
) -> DataFrame:
    """Count the ``paths`` from each user, through statements and their tables, to each catalog."""
    return follow_path(open_graph(spark, source), steps).toDF(
        "user_iri", "catalog_iri", "paths"
    )


def unread_tables(spark: SparkSession, source: GraphInput) -> DataFrame:
    """Find listed tables that no notebook, saved query or flow reads; ``is_written`` flags those with a writer."""
    graph = open_graph(spark, source)
    tables = match(
        graph, ("?table_iri", A, "Table"), ("?table_iri", "tableName", "?table_name")
    )
    unread = exists(tables, graph, (ANY, READ_PREDICATES, "?table_iri"), negate=True)
    written = match(graph, (ANY, WRITE_PREDICATES, "?table_iri")).withColumn(
        "is_written", lit(True)
    )
    return (
        join(unread, written, "left")
        .select("table_iri", "table_name", "is_written")
        .fillna(False)
    )


def top_tables_per_catalog(
    spark: SparkSession, source: GraphInput, count: int = 10
) -> DataFrame:
    """Return the top ``count`` tables per catalog by distinct readers, breaking ties by ascending IRI."""
    graph = open_graph(spark, source)
    reader_counts = (
        match(graph, ("?reader", READ_PREDICATES, "?table_iri"))
        .groupBy("table_iri")
        .agg(F.count("*").alias("readers"))
    )
    with_catalogs = join(reader_counts, match(graph, *TABLE_HIERARCHY))
    ranked = top_per_key(
        with_catalogs, ["catalog_iri"], [desc("readers"), "table_iri"], count
    )
    return ranked.select("catalog_iri", "place", "table_iri", "readers")


def compute_usage(spark: SparkSession, source: GraphInput) -> DataFrame:
    """Count the statements, users and tables for every listed warehouse and cluster, including idle ones.

    Returns ``compute_iri, kind, query_count, user_count, table_count``.
    """
    graph = open_graph(spark, source)
    statements = describe(
        graph, "query", compute_iri="queryCompute", user="executedBy"
    ).dropna(subset="compute_iri")
    tables = never_broadcast(match(graph, ("?query", _STATEMENT_TABLES, "?table")))
    with_tables = join(statements, tables, "left")
    counts = with_tables.groupBy("compute_iri").agg(
        *(
            count_distinct(name).alias(f"{name}_count")
            for name in ("query", "user", "table")
        )
    )
    resources = graph.rows([A], classes=["Warehouse", "Cluster"])
    resources = resources.select(
        col("s").alias("compute_iri"), graph.ns.local_name("o").alias("kind")
    ).distinct()
    return resources.join(counts, "compute_iri", "left").fillna(0)


def co_read_tables(spark: SparkSession, source: GraphInput) -> DataFrame:
    """Find table pairs read together by at least two statements, to suggest joins and related data.

    Returns ``table_a, table_b, statements`` and the ``jaccard`` similarity of their statement sets.
    """
    reads = match(
        open_graph(spark, source), ("?group", "queryReadTable", "?item")
    ).select("group", "item")
    return find_cooccurring_pairs(reads).toDF(
        "table_a", "table_b", "statements", "jaccard"
    )

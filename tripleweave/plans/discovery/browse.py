"""Search and describe assets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    sort_array,
    when,
)

from tripleweave.functions.text import ascii_lower
from tripleweave.ontology import platform_ontology
from tripleweave.operators.joins import key_hash, skew_join
from tripleweave.operators.patterns import (
    A,
    Literal,
    Pattern,
    describe,
    lookup,
    match,
    optional,
)
from tripleweave.plans.inputs import GraphInput, open_graph
from tripleweave.plans.mappings.definitions import (
    OPTIONAL_MAPPING_NAMES,
    READ_PREDICATES,
    WRITE_PREDICATES,
)

_CALENDAR = "table/common/lookups/calendar+days"

# Default lookups: one table as subject, the same table as object, all runtime versions, and all views.
LOOKUPS: Mapping[int, Pattern] = {
    1: (_CALENDAR, "?p", "?o"),
    2: ("?s", "?p", _CALENDAR),
    3: ("?s", "dbrVersion", "?o"),
    4: ("?s", "tableType", Literal("VIEW")),
}

TABLE_OWNERS: Sequence[Pattern] = (
    ("?table_iri", "tableInSchema", "?schema_iri"),
    ("?table_iri", "tableOwnerEmail", "?email"),
    ("?user_iri", "userEmail", "?email"),
)

TABLE_HIERARCHY: Sequence[Pattern] = (
    ("?table_iri", "tableInSchema", "?schema_iri"),
    ("?schema_iri", "inCatalog", "?catalog_iri"),
)


def match_triple_patterns(
    spark: SparkSession, source: GraphInput, patterns: Mapping[int, Pattern] = LOOKUPS
) -> DataFrame:
    """Look up the triples that match each of several numbered patterns, in a single scan of the graph."""
    return lookup(open_graph(spark, source), patterns)


def match_table_owners(
    spark: SparkSession, source: GraphInput, patterns: Sequence[Pattern] = TABLE_OWNERS
) -> DataFrame:
    """Resolve each table's owner email to users by exact match.

    Returns one column per variable of ``patterns``: ``table_iri, schema_iri, email, user_iri``.
    """
    solutions = match(open_graph(spark, source), *patterns)
    return solutions.drop(*(f"{name}_is_iri" for name in solutions.columns))


def match_optional_compute(spark: SparkSession, source: GraphInput) -> DataFrame:
    """List every statement with its user, compute resource and compute names, where available."""
    graph = open_graph(spark, source)
    statements = describe(
        graph, "query_iri", "Query", user_iri="executedBy", compute_iri="queryCompute"
    )
    statements = optional(
        statements,
        graph,
        ("?compute_iri", ("warehouseName", "clusterName"), "?compute_name"),
    )
    return statements.select("query_iri", "user_iri", "compute_iri", "compute_name")


def tables_per_catalog(spark: SparkSession, source: GraphInput) -> DataFrame:
    """Count each catalog's tables and the schemas that contain them, following the containment hierarchy."""
    return (
        match(open_graph(spark, source), *TABLE_HIERARCHY)
        .groupBy("catalog_iri")
        .agg(
            count_distinct("schema_iri").alias("schema_count"),
            count_distinct("table_iri").alias("table_count"),
        )
    )


def search_names(
    spark: SparkSession, source: GraphInput, text: str = "invoice"
) -> DataFrame:
    """Find all assets, including columns and functions, whose name contains ``text``, ignoring ASCII case.

    Returns ``node_iri, p, matched_name``.
    """
    graph = open_graph(spark, source, include=OPTIONAL_MAPPING_NAMES)
    return (
        graph.rows(platform_ontology(graph.ns).subproperties(graph.ns.term("name")))
        .filter(ascii_lower("o").contains(ascii_lower(lit(text))))
        .selectExpr("s AS node_iri", "p", "o AS matched_name")
        .distinct()
    )


def table_profiles(spark: SparkSession, source: GraphInput) -> DataFrame:
    """Pivot the triples into one wide row per listed table, for reports and catalog pages.

    Returns ``table_iri, table_name, schema_iri, table_types, owners, readers, writers``.
    """
    graph = open_graph(spark, source)

    def get_object(*predicates: str) -> Column:
        return when(
            col("p").isin([graph.ns.term(name) for name in predicates]), col("o")
        )

    table_metadata = (
        graph.rows(
            [A, "tableName", "tableInSchema", "tableType", "tableOwnerEmail"],
            classes=["Table"],
        )
        .groupBy(key_hash("s"), col("s").alias("table_iri"))
        .agg(
            count(get_object(A)).alias("listings"),
            F.min(get_object("tableName")).alias("table_name"),
            F.min(get_object("tableInSchema")).alias("schema_iri"),
            sort_array(collect_set(get_object("tableType"))).alias("table_types"),
            sort_array(collect_set(get_object("tableOwnerEmail"))).alias("owners"),
        )
        .filter("listings > 0")
        .select("table_iri", "table_name", "schema_iri", "table_types", "owners")
    )
    usage_counts = (
        graph.triples(READ_PREDICATES + WRITE_PREDICATES)
        .groupBy(col("o").alias("table_iri"))
        .agg(
            count(get_object(*READ_PREDICATES)).alias("readers"),
            count(get_object(*WRITE_PREDICATES)).alias("writers"),
        )
    )
    return skew_join(table_metadata, usage_counts, "table_iri", "left").fillna(
        0, ["readers", "writers"]
    )

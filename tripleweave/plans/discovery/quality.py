"""Metadata quality checks: missing references, conflicting values and duplicate tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    inline,
    size,
    sort_array,
    struct,
    when,
)

from tripleweave.functions.iri import RDF_TYPE
from tripleweave.operators.joins import key_hash, skew_join
from tripleweave.operators.similarity import find_similar_sets
from tripleweave.plans.inputs import GraphInput, SourceInput, open_graph
from tripleweave.plans.mappings.definitions import DEFAULT_MAPPINGS, LINEAGE
from tripleweave.sources import open_sources
from tripleweave.sources.schemas import LISTED_TABLE_KEY
from tripleweave.storage.scratch import Saved

# Predicates in the default graph that should have at most one value per node.
SINGLE_VALUED = tuple(
    predicate
    for mapping in DEFAULT_MAPPINGS
    if mapping not in LINEAGE
    for predicate, term in mapping.properties
    if not term.is_list
)


def dangling_links(spark: SparkSession, source: GraphInput) -> DataFrame:
    """Find link targets that no source lists, such as dropped tables and removed users.

    Returns ``p, missing_iri`` and ``links``, the number of distinct nodes that reference the target.

    Missing targets are computed first so that only the few links to them are shuffled.
    """
    graph = open_graph(spark, source)
    join_keys = ["missing_iri"]
    links = graph.links(repeats=True).withColumnRenamed("o", "missing_iri")
    node_refs = links.selectExpr(*join_keys, "false AS is_listed").union(
        graph.rows([RDF_TYPE]).selectExpr("s", "true")
    )
    nodes = node_refs.groupBy(*join_keys).agg(bool_or("is_listed").alias("is_listed"))
    missing_targets = Saved(nodes.filter("NOT is_listed").select(*join_keys))
    dangling = skew_join(
        links, missing_targets.broadcast_if_small(), join_keys, "left_semi"
    )
    return dangling.groupBy("p", *join_keys).agg(count_distinct("s").alias("links"))


def conflicting_values(
    spark: SparkSession, source: GraphInput, predicates: Collection[str] = SINGLE_VALUED
) -> DataFrame:
    """Find nodes with multiple values for a single-valued predicate, often from change logs or name collisions.

    Returns ``s, p, value_count`` and the sorted ``found_values``.
    """
    return (
        open_graph(spark, source)
        .possibly_multi_valued(predicates)
        .groupBy(key_hash("s", "p"), "s", "p")
        .agg(sort_array(collect_set("o")).alias("found_values"))
        .select(
            "s",
            "p",
            size("found_values").cast("long").alias("value_count"),
            "found_values",
        )
        .filter("value_count > 1")
    )


def graph_class_summary(spark: SparkSession, source: GraphInput) -> DataFrame:
    """Summarize predicate usage and coverage for each asserted class.

    Returns ``class_iri, p, instances, instances_with, triples, max_values, coverage``.
    """
    graph = open_graph(spark, source)
    asserted_class = when(col("p") == RDF_TYPE, col("o")).alias("class_iri")
    # The collected arrays are bounded by the vocabulary size, regardless of a node's triple count.
    nodes = (
        graph.triples()
        .groupBy("s", "p", asserted_class)
        .count()
        .groupBy(key_hash("s"), "s")
        .agg(
            collect_list("class_iri").alias("classes"),
            collect_set(struct("p", "count")).alias("predicates"),
        )
    )
    class_size = F.max(when(col("p") == RDF_TYPE, col("instances_with"))).over(
        Window.partitionBy("class_iri")
    )
    return (
        nodes.select(explode("classes").alias("class_iri"), "predicates")
        .select("class_iri", inline("predicates"))
        .groupBy("class_iri", "p")
        .agg(
            count("*").alias("instances_with"),
            F.sum("count").alias("triples"),
            F.max("count").alias("max_values"),
        )
        .select(
            "class_iri",
            "p",
            class_size.alias("instances"),
            "instances_with",
            "triples",
            "max_values",
        )
        .filter(col("p") != RDF_TYPE)
        .withColumn("coverage", col("instances_with") / col("instances"))
    )


def similar_tables_by_columns(
    spark: SparkSession, source: SourceInput, threshold: float = 0.8
) -> DataFrame:
    """Find likely duplicates: all table pairs whose column names have Jaccard similarity of at least ``threshold``.

    Returns ``table_a, table_b, shared_columns, jaccard``.
    """
    sources = open_sources(spark, source)
    columns = (
        sources.read("info_tables", *LISTED_TABLE_KEY, "table_columns.column_name")
        .select(
            sources.ns.node("table", *LISTED_TABLE_KEY).alias("name"),
            "table_columns.column_name",
        )
        .select("name", explode("column_name").alias("item"))
        .dropna(subset="item")
    )
    return find_similar_sets(columns, threshold).toDF(
        "table_a", "table_b", "shared_columns", "jaccard"
    )

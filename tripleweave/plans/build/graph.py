"""Build the graph and write it in the storage layouts that downstream consumers need."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, count, count_distinct

from tripleweave.functions.iri import DEFAULT_NS, Namespace
from tripleweave.operators.dictionary import encode_triples, build_term_dictionary
from tripleweave.operators.graph import MappedGraph, TripleTable
from tripleweave.operators.mapping import SPO, TRIPLE_SCHEMA, Mapping
from tripleweave.plans.inputs import GraphInput, SourceInput, open_graph
from tripleweave.plans.mappings.definitions import (
    OPTIONAL_MAPPING_NAMES,
    USERS,
    select_mappings,
)
from tripleweave.plans.mappings.jobs import USERS_TABLE, ingest_users
from tripleweave.sources import open_sources
from tripleweave.storage.scratch import materialize, scratch_scope
from tripleweave.storage.tables import (
    SPLIT_BYTES,
    cluster,
    output_folder,
    save_table,
    small_splits,
)


def build_graph(
    spark: SparkSession,
    source: SourceInput,
    output: str | None = None,
    table: str = "triples",
    include: Iterable[str | Mapping] = (),
    namespace: str | None = None,
) -> DataFrame:
    """Map the twelve sources to triples and write them to one table, clustered by ``s, p, o``.

    The job fails before writing anything if a mapped column is missing. Otherwise it writes the users table
    to the same database as ``table``, registers every mapping as a temporary view and overwrites ``table``.
    ``include`` adds custom mappings, or optional ones by name, and ``namespace`` overrides the sources' base
    IRI. Triples are not deduplicated.
    """
    sources = open_sources(spark, source)
    mappings = select_mappings(include)
    if namespace:
        sources = sources.in_namespace(Namespace(namespace))
    MappedGraph(sources, mappings).require_columns()

    database, separator, _ = table.rpartition(".")
    users_table = f"{database}{separator}{USERS_TABLE}"
    ingest_users(spark, sources, output, users_table)
    graph = MappedGraph(
        sources, [USERS.over(users_table) if m is USERS else m for m in mappings]
    )

    graph.create_views()
    return save_table(
        graph.rows(),
        table,
        output,
        "The platform's metadata as RDF triples",
        cluster_by=SPO,
    )


def build_graph_extended(
    spark: SparkSession,
    source: SourceInput,
    output: str | None = None,
    table: str = "triples_extended",
    include: Iterable[str | Mapping] = OPTIONAL_MAPPING_NAMES,
    namespace: str | None = None,
) -> DataFrame:
    """Build the graph, also including columns, functions, regions, metastore links and lineage timestamps."""
    return build_graph(spark, source, output, table, include, namespace)


def build_graph_distinct(
    spark: SparkSession,
    source: GraphInput,
    output: str | None = None,
    table: str = "triples_distinct",
) -> DataFrame:
    """Write deduplicated triples, with a ``copies`` column counting how often the mappings emit each one."""
    triple_counts = open_graph(spark, source).counted()
    return save_table(
        triple_counts,
        table,
        output,
        "The platform's metadata as a set of RDF triples",
        cluster_by=SPO,
    )


def store_graph_by_predicate(
    spark: SparkSession, source: GraphInput, output: str | None = None
) -> DataFrame:
    """Write the distinct triples partitioned by predicate, and publish per-predicate statistics.

    Files are sorted by ``s, o``, and writes for a large predicate are spread across multiple tasks. Returns
    the table ``predicate_statistics``: ``p, o_is_iri, triples, subjects, objects``.
    """
    triples = cluster(open_graph(spark, source).triples(), ("p", "s", "o"))
    with output_folder(spark, output, "triples_by_predicate").replacing() as folder:
        triples.write.option("parquet.block.size", SPLIT_BYTES).partitionBy(
            "p"
        ).parquet(folder)

    statistics = (
        spark.read.schema(TRIPLE_SCHEMA)
        .parquet(folder)
        .groupBy("p")
        .agg(
            bool_or("o_is_iri").alias("o_is_iri"),
            count("*").alias("triples"),
            count_distinct("s").alias("subjects"),
            count_distinct("o").alias("objects"),
        )
    )
    # Use small splits because each task holds all distinct subjects and objects of its input in memory.
    with small_splits(spark):
        return save_table(
            statistics,
            "predicate_statistics",
            output,
            "Sizes of the graph's predicates",
        )


def read_graph_by_predicate(
    spark: SparkSession, output: str, ns: Namespace = DEFAULT_NS
) -> TripleTable:
    """Read the output of :func:`store_graph_by_predicate`. Queries on it prune partitions by predicate."""
    folder = output_folder(spark, output, "triples_by_predicate").current()
    return TripleTable(
        spark.read.schema(TRIPLE_SCHEMA).parquet(folder), ns, is_set=True
    )


def encode_graph_terms(
    spark: SparkSession, source: GraphInput, output: str | None = None
) -> DataFrame:
    """Write the graph as dictionary-encoded integer triples, for graph tools and compact loading.

    The folders ``terms`` and ``triples`` are published together under ``encoded_graph``, since ids
    are not stable across runs. Returns the stored dictionary: ``term, is_iri, term_id, uses``.
    """
    with scratch_scope(), output_folder(
        spark, output, "encoded_graph"
    ).replacing() as folder:
        triples = materialize(open_graph(spark, source).triples())
        term_dictionary = build_term_dictionary(triples)
        term_dictionary.write.parquet(f"{folder}/terms")
        terms = spark.read.schema(term_dictionary.schema).parquet(f"{folder}/terms")
        encode_triples(triples, terms).write.parquet(f"{folder}/triples")
    return terms.drop("is_predicate")

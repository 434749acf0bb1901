"""Validate the sources before a build and the graph after it."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, expr, lit, when, zeroifnull

from tripleweave.ontology import platform_ontology
from tripleweave.operators.conformance import check_conformance
from tripleweave.operators.frames import constant_table, union_all
from tripleweave.operators.graph import MappedGraph
from tripleweave.operators.mapping import Mapping
from tripleweave.plans.inputs import GraphInput, SourceInput, open_graph
from tripleweave.plans.mappings.definitions import (
    OPTIONAL_MAPPING_NAMES,
    select_mappings,
)
from tripleweave.sources import open_sources
from tripleweave.storage.tables import save_table

_COUNTS = ("input_rows", "lost_rows", "triples", "distinct_triples", "subjects")


def validate_sources(
    spark: SparkSession,
    source: SourceInput,
    output: str | None = None,
    include: Iterable[str | Mapping] = (),
) -> DataFrame:
    """Report row counts for every mapping, and quarantine rows that produce no triples.

    Raises ``MissingColumnsError`` listing every mapped column missing from a source. Quarantined rows are
    written to the table ``lost_rows`` as JSON, with their mapping's name. Returns one row per mapping:
    ``mapping, input_rows, lost_rows, triples, distinct_triples, subjects``.
    """
    graph = MappedGraph(open_sources(spark, source), select_mappings(include))
    graph.require_columns()

    scans = graph.scans()
    input_rows = union_all(
        _explode_by_mapping(df, {m: m.condition() for m in mappings})
        for df, mappings in scans
    )
    rejected_rows = union_all(
        _explode_by_mapping(
            df, {m: m.condition() & ~m.yields_triples(graph.ns) for m in mappings}
        )
        for df, mappings in scans
    )
    quarantined_rows = save_table(
        rejected_rows,
        "lost_rows",
        output,
        "Source rows that gave their mapping no triple",
    )

    subject_counts = (
        graph.counted(tagged=True)
        .groupBy("mapping", "s")
        .agg(F.sum("copies").alias("triples"), count("*").alias("distinct_triples"))
    )
    partial_counts = (
        constant_table(
            spark, [(mapping.name,) for mapping in graph.mappings], "mapping string"
        )
        .unionByName(
            input_rows.withColumn("input_rows", lit(1)), allowMissingColumns=True
        )
        .unionByName(
            quarantined_rows.withColumn("lost_rows", lit(1)), allowMissingColumns=True
        )
        .unionByName(
            subject_counts.withColumn("subjects", lit(1)), allowMissingColumns=True
        )
    )
    return partial_counts.groupBy("mapping").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in _COUNTS)
    )


def _explode_by_mapping(df: DataFrame, conditions: dict[Mapping, Column]) -> DataFrame:
    """Return each ``source_row`` as JSON, once for every ``mapping`` whose condition it satisfies."""
    mapping_names = array(
        *(when(condition, mapping.name) for mapping, condition in conditions.items())
    )
    return (
        df.filter(reduce(operator.or_, conditions.values()))
        .select(
            explode(mapping_names).alias("mapping"),
            expr("to_json(struct(*)) AS source_row"),
        )
        .filter("mapping IS NOT NULL")
    )


def validate_graph(
    spark: SparkSession,
    source: GraphInput,
    include: Iterable[str | Mapping] = OPTIONAL_MAPPING_NAMES,
) -> DataFrame:
    """Validate every triple against the ontology to find mismatches between a new mapping and the vocabulary.

    Returns one row per predicate ``p``: whether it is ``declared``, its ``row_count``, and how many rows have
    a ``wrong_subject`` or a ``wrong_object``. Violations are IRIs whose kind is outside the domain or range,
    literals where an IRI is expected or vice versa, and undeclared classes.
    """
    graph = open_graph(spark, source, include)
    return check_conformance(graph, platform_ontology(graph.ns))

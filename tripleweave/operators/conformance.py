"""Validate triples against an ontology's class and property declarations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    count,
    count_if,
    isnotnull,
)

from tripleweave.functions.iri import IDENTIFIED_KINDS, NAMED_KINDS, OWL, RDF_TYPE
from tripleweave.ontology import Ontology
from tripleweave.operators.frames import constant_table
from tripleweave.operators.graph import Graph


def check_conformance(graph: Graph, ontology: Ontology) -> DataFrame:
    """Count ontology violations per predicate, returning ``p, declared, row_count, wrong_subject, wrong_object``.

    A node's class is inferred from the kind in its IRI, so this takes one scan and shuffles only counts. Nodes
    whose kind is not defined by the platform are exempt from the domain and range checks.
    """
    ns = graph.ns
    superclasses = ontology.superclasses()
    domains = ontology.domains()
    ranges = ontology.ranges()
    class_by_kind = {
        kind: ns.term(kind.title()) for kind in NAMED_KINDS | IDENTIFIED_KINDS
    }

    def get_disallowed_kinds(required_classes: set[str]) -> list[str]:
        return [
            kind
            for kind, cls in class_by_kind.items()
            if not required_classes <= {cls, *superclasses.get(cls, ())}
        ]

    def has_kind_in(node_column: str, kinds_column: str) -> Column:
        return array_contains(kinds_column, ns.kind_of(node_column))

    object_properties = ontology.instances(OWL + "ObjectProperty") | {RDF_TYPE}
    constraints = constant_table(
        graph.spark,
        [
            (
                predicate,
                predicate in object_properties,
                get_disallowed_kinds(domains.get(predicate, set())),
                get_disallowed_kinds(ranges.get(predicate, set())),
            )
            for predicate in object_properties
            | ontology.instances(OWL + "DatatypeProperty")
        ],
        "p string, is_link boolean, not_subjects array<string>, not_objects array<string>",
    )
    is_unknown_class = (col("p") == RDF_TYPE) & ~col("o").isin(
        *ontology.instances(OWL + "Class")
    )
    is_invalid_object = (
        (col("o_is_iri") != col("is_link"))
        | has_kind_in("o", "not_objects")
        | is_unknown_class
    )
    return (
        graph.rows()
        .join(broadcast(constraints), "p", "left")
        .groupBy("p", isnotnull("is_link").alias("declared"))
        .agg(
            count("*").alias("row_count"),
            count_if(has_kind_in("s", "not_subjects")).alias("wrong_subject"),
            count_if(is_invalid_object).alias("wrong_object"),
        )
    )

"""Jobs that expose the ontology with usage counts for each term in the graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when, zeroifnull

from tripleweave.algorithms.propagation import hop_counts
from tripleweave.functions.iri import RDF_TYPE
from tripleweave.ontology import platform_ontology
from tripleweave.ontology.model import SUBCLASS_OF, SUBPROPERTY_OF
from tripleweave.operators.mapping import TRIPLE_COLUMNS
from tripleweave.plans.inputs import GraphInput, open_graph


def compute_hierarchy_closure(
    triples: DataFrame, relation: str, max_depth: int | None = None
) -> DataFrame:
    """Return the transitive closure of ``relation``: each ``term``, strict ``ancestor`` and minimum ``distance``.

    Works on any triple table. Pass the hierarchy's ``max_depth``, if known, to avoid convergence checks.
    """
    edges = triples.filter((col("p") == relation) & col("o_is_iri")).selectExpr(
        "s AS src", "o AS dst"
    )
    reached = hop_counts(
        edges, edges.selectExpr("src AS term", "src AS node"), ["term"], max_depth
    )
    return reached.filter("term != node").toDF("term", "ancestor", "distance")


def create_ontology_view(
    spark: SparkSession, source: GraphInput, view: str = "ontology"
) -> DataFrame:
    """Register the ontology as a temporary view with the graph's schema, so that the two can be joined.

    Returns the view's rows with ``uses``: the number of distinct triples in the graph that have the row's
    subject as their predicate or asserted class.
    """
    graph = open_graph(spark, source)
    platform_ontology(graph.ns).to_table(spark).createOrReplaceTempView(view)
    term = when(col("p") == RDF_TYPE, col("o")).otherwise(col("p"))
    usage_counts = graph.triples().groupBy(term.alias("s")).count()
    return (
        spark.table(view)
        .join(usage_counts, "s", "left")
        .select(*TRIPLE_COLUMNS, zeroifnull("count").alias("uses"))
    )


def compute_class_closure(spark: SparkSession, source: GraphInput) -> DataFrame:
    """Compute the transitive closure of the class hierarchy by local name, with instance counts.

    Returns ``subclass, ancestor, distance, instances``; ``instances`` counts the subclass's asserted instances.
    """
    graph = open_graph(spark, source)
    ontology = platform_ontology(graph.ns)
    closure = compute_hierarchy_closure(
        ontology.to_table(spark), SUBCLASS_OF, ontology.max_depth(SUBCLASS_OF)
    )
    instance_counts = graph.triples([RDF_TYPE]).groupBy(col("o").alias("term")).count()
    return closure.join(instance_counts, "term", "left").select(
        graph.ns.local_name("term").alias("subclass"),
        graph.ns.local_name("ancestor").alias("ancestor"),
        "distance",
        zeroifnull("count").alias("instances"),
    )


def compute_property_closure(spark: SparkSession, source: GraphInput) -> DataFrame:
    """Compute the transitive closure of the property hierarchy, with distinct triple counts per subproperty.

    Returns ``subproperty, ancestor, distance, triples``.
    """
    graph = open_graph(spark, source)
    ontology = platform_ontology(graph.ns)
    closure = compute_hierarchy_closure(
        ontology.to_table(spark), SUBPROPERTY_OF, ontology.max_depth(SUBPROPERTY_OF)
    )
    triple_counts = (
        graph.triples(ontology.superproperties())
        .groupBy(col("p").alias("term"))
        .count()
    )
    return closure.join(triple_counts, "term", "left").select(
        col("term").alias("subproperty"),
        "ancestor",
        "distance",
        zeroifnull("count").alias("triples"),
    )

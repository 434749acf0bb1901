"""Extract and classify the grants nested in the listings."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    transform,
    when,
    zeroifnull,
)

from tripleweave.functions.iri import RDF_TYPE, encode_segments, iri_template
from tripleweave.functions.text import ascii_lower
from tripleweave.ontology.privileges import PRIVILEGES
from tripleweave.operators.frames import constant_table, union_all
from tripleweave.operators.graph import MappedGraph
from tripleweave.operators.mapping import SPO, Mapping
from tripleweave.operators.terms import Each, Link, Node, Template
from tripleweave.plans.access.cover import user_principals, read_listing_with_grants
from tripleweave.plans.inputs import SourceInput
from tripleweave.plans.mappings.definitions import (
    CATALOGS,
    METASTORES,
    SCHEMATA,
    TABLES,
    VOLUMES,
)
from tripleweave.sources import Sources, open_sources
from tripleweave.storage.tables import save_table

# Table types that have their own privilege family. All other types use the Table family.
VIEW_FAMILIES = {"VIEW": "View", "MATERIALIZED_VIEW": "MaterializedView"}


def all_grants(sources: Sources) -> DataFrame:
    """Return ``securable_iri, family, grantee, privilege`` for all grants in the five listings, keeping duplicates."""
    listings = []
    for mapping in (METASTORES, CATALOGS, SCHEMATA, TABLES, VOLUMES):
        family = lit(mapping.rdf_class)
        if mapping is TABLES:
            sources.require({TABLES.source: ["table_type"]})
            view_cases = (
                when(col("table_type") == table_type, name)
                for table_type, name in VIEW_FAMILIES.items()
            )
            family = coalesce(*view_cases, family)
        securable = mapping.subject.column(sources.ns).alias("securable_iri")
        listings.append(
            read_listing_with_grants(sources, mapping).select(
                securable, family.alias("family"), "grants"
            )
        )
    return (
        union_all(listings)
        .withColumn("entry", explode("grants"))
        .filter("entry IS NOT NULL")
        .select("securable_iri", "family", "entry.grantee", "entry.privilege")
    )


def classify_grants(spark: SparkSession, source: SourceInput) -> DataFrame:
    """Label every grant with its ``privilege_classes`` and their ``action``.

    Both are null if the ontology has no privilege with that exact label in the securable's family,
    which flags privileges that are misspelled or granted on the wrong type of securable.
    """
    classes_by_key = defaultdict(list)
    for privilege in sorted(PRIVILEGES):
        classes_by_key[privilege.family, privilege.label, privilege.action].append(
            privilege.privilege_class
        )
    privilege_lookup = constant_table(
        spark,
        [(*key, class_names) for key, class_names in classes_by_key.items()],
        "family string, privilege string, action string, privilege_classes array<string>",
    )
    grants = all_grants(open_sources(spark, source))
    return grants.join(
        broadcast(privilege_lookup), ["family", "privilege"], "left"
    ).select(*grants.columns, "privilege_classes", "action")


def build_access_graph(
    spark: SparkSession,
    source: SourceInput,
    output: str | None = None,
    table: str = "triples_access",
) -> DataFrame:
    """Write grants and group memberships as distinct triples that join with the graph, clustered by ``s, p, o``.

    Each grant is a node typed with its privilege classes, falling back to ``SecurablePrivilege``. It is ``grantedOn``
    a securable and ``grantedTo`` a principal (an ASCII-lowercased email or group). ``hasPrincipal`` links users to
    their principals.
    """
    sources = open_sources(spark, source)
    classes = coalesce("privilege_classes", array(lit("SecurablePrivilege")))
    grant_mapping = Mapping(
        "map_grants",
        source=classify_grants(spark, sources),
        subject=Template(
            "grant/",
            sources.ns.local_name("securable_iri"),
            encode_segments("grantee", "privilege"),
        ),
        properties=[
            (
                RDF_TYPE,
                Each(
                    transform(
                        classes, lambda name: iri_template(sources.ns.base, name)
                    ),
                    links=True,
                ),
            ),
            ("grantedOn", Link("securable_iri")),
            ("grantedTo", Node("principal", ascii_lower("grantee"))),
        ],
    )
    membership_mapping = Mapping(
        "map_principals",
        source=user_principals(sources),
        subject=Node("user", "user_id"),
        properties=[("hasPrincipal", Node("principal", "principal"))],
    )
    triples = MappedGraph(sources, [grant_mapping, membership_mapping]).triples()
    return save_table(
        triples,
        table,
        output,
        "Grants and group memberships as RDF triples",
        cluster_by=SPO,
    )


def privilege_taxonomy(spark: SparkSession, source: SourceInput) -> DataFrame:
    """List the ontology's privileges as ``privilege_class, family, label, action, grant_count``."""
    taxonomy = constant_table(
        spark,
        PRIVILEGES,
        "privilege_class string, family string, label string, action string",
    )
    grant_counts = (
        all_grants(open_sources(spark, source))
        .groupBy("family", col("privilege").alias("label"))
        .count()
    )
    return taxonomy.join(grant_counts, ["family", "label"], "left").select(
        *taxonomy.columns, zeroifnull("count").alias("grant_count")
    )

"""One job per mapping. Each returns ``s, p, o, o_is_iri``; duplicate source rows produce duplicate triples."""

from pyspark.sql import DataFrame, SparkSession

from tripleweave.operators.changelog import latest_per_key
from tripleweave.operators.graph import MappedGraph
from tripleweave.operators.mapping import Mapping
from tripleweave.plans.inputs import SourceInput
from tripleweave.plans.mappings import definitions
from tripleweave.sources import open_sources
from tripleweave.sources.users import read_users
from tripleweave.storage.tables import save_table

USERS_TABLE = "users_table"


def _run_mappings(
    spark: SparkSession, source: SourceInput, *mappings: Mapping
) -> DataFrame:
    return MappedGraph(open_sources(spark, source), mappings).rows()


def map_metastores(spark: SparkSession, source: SourceInput) -> DataFrame:
    """Map each metastore's ID, name and cloud region to triples."""
    return _run_mappings(spark, source, definitions.METASTORES)


def map_regions(spark: SparkSession, source: SourceInput) -> DataFrame:
    """Map each distinct metastore region to triples, linking it to its cloud provider if recognized."""
    return _run_mappings(spark, source, definitions.REGIONS)


def map_catalogs(spark: SparkSession, source: SourceInput) -> DataFrame:
    """Map each catalog's name and owner to triples. Same-named catalogs in different metastores share a node."""
    return _run_mappings(spark, source, definitions.CATALOGS)


def map_catalog_metastore(spark: SparkSession, source: SourceInput) -> DataFrame:
    """Link catalogs to their metastores, the top level of the containment hierarchy."""
    return _run_mappings(spark, source, definitions.CATALOG_METASTORE)


def map_schemata(spark: SparkSession, source: SourceInput) -> DataFrame:
    """Map each schema's name, owner and catalog to triples."""
    return _run_mappings(spark, source, definitions.SCHEMATA)


def map_tables(spark: SparkSession, source: SourceInput) -> DataFrame:
    """Map the name, type, owner and schema of each table or view to triples."""
    return _run_mappings(spark, source, definitions.TABLES)


def map_columns(
    spark: SparkSession, source: SourceInput, listing: str | DataFrame | None = None
) -> DataFrame:
    """Map each column's name, data type and parent table to triples.

    If given, ``listing`` (a table with one row per column) replaces the nested arrays in ``info_tables``.
    """
    return _run_mappings(
        spark,
        source,
        (
            definitions.COLUMNS
            if listing is None
            else definitions.build_flat_columns_mapping(listing)
        ),
    )


def map_volumes(spark: SparkSession, source: SourceInput) -> DataFrame:
    """Map each storage volume's name, owner and schema to triples."""
    return _run_mappings(spark, source, definitions.VOLUMES)


def map_functions(spark: SparkSession, source: SourceInput) -> DataFrame:
    """Map each registered function's name and schema to triples."""
    return _run_mappings(spark, source, definitions.FUNCTIONS)


def map_workspaces(spark: SparkSession, source: SourceInput) -> DataFrame:
    """Map each workspace's name and status to triples."""
    return _run_mappings(spark, source, definitions.WORKSPACES)


def ingest_users(
    spark: SparkSession,
    source: SourceInput,
    output: str | None = None,
    table: str = USERS_TABLE,
) -> DataFrame:
    """Save the user directory as a typed table that downstream jobs read by name.

    Returns the saved ``id, active, display_name, groups, emails``, one row per directory record.
    """
    users = read_users(open_sources(spark, source))
    return save_table(
        users,
        table,
        output,
        "Directory accounts with their group names and email addresses",
    )


def map_users(
    spark: SparkSession, source: SourceInput, output: str | None = None
) -> DataFrame:
    """Save the users table, then map each user's ID and email addresses to triples."""
    ingest_users(spark, source, output)
    return _run_mappings(spark, source, definitions.USERS.over(USERS_TABLE))


def map_warehouses(spark: SparkSession, source: SourceInput) -> DataFrame:
    """Map all versions of each SQL warehouse to triples, including historical names."""
    return _run_mappings(spark, source, definitions.WAREHOUSES)


def map_clusters(spark: SparkSession, source: SourceInput) -> DataFrame:
    """Map all versions of each cluster to triples, including historical names, runtimes and owners."""
    return _run_mappings(spark, source, definitions.CLUSTERS)


def map_current_compute(spark: SparkSession, source: SourceInput) -> DataFrame:
    """Map only the latest version of each warehouse and cluster to triples."""
    sources = open_sources(spark, source)

    def restrict_to_latest(
        mapping: Mapping, key_cols: tuple[str, ...], order_cols: tuple[str, ...]
    ) -> Mapping:
        return mapping.over(
            latest_per_key(
                sources.read(mapping.source, *key_cols, *order_cols),
                key_cols,
                order_cols,
            )
        )

    warehouses = restrict_to_latest(
        definitions.WAREHOUSES, definitions.WAREHOUSE_KEY, definitions.WAREHOUSE_ORDER
    )
    clusters = restrict_to_latest(
        definitions.CLUSTERS, definitions.CLUSTER_KEY, definitions.CLUSTER_ORDER
    )
    return _run_mappings(spark, sources, warehouses, clusters)


def map_flows(spark: SparkSession, source: SourceInput) -> DataFrame:
    """Map the latest version of each data flow to triples: name, creator, run-as account and workspace."""
    return _run_mappings(spark, source, definitions.FLOWS)


def map_query_history(spark: SparkSession, source: SourceInput) -> DataFrame:
    """Link each executed statement to its user, workspace and compute (warehouse, falling back to cluster)."""
    return _run_mappings(spark, source, definitions.QUERY_HISTORY)


def map_notebook_lineage(spark: SparkSession, source: SourceInput) -> DataFrame:
    """Link notebooks to the tables that they read and write."""
    return _run_mappings(spark, source, definitions.NOTEBOOK_LINEAGE)


def map_query_lineage(spark: SparkSession, source: SourceInput) -> DataFrame:
    """Link the statements of saved queries to the tables that they read and write."""
    return _run_mappings(spark, source, definitions.QUERY_LINEAGE)


def map_flow_lineage(spark: SparkSession, source: SourceInput) -> DataFrame:
    """Link data flows to the tables that they read and write."""
    return _run_mappings(spark, source, definitions.FLOW_LINEAGE)


def map_job_lineage(spark: SparkSession, source: SourceInput) -> DataFrame:
    """Link jobs and their tasks to the tables that they read and write, and each task to its job.

    Also registers the ``map_job_lineage`` view. ``build_graph(include=JOB_LINEAGE)`` adds the triples to the graph.
    """
    MappedGraph(open_sources(spark, source), definitions.JOB_LINEAGE).create_views()
    return spark.table("map_job_lineage")


def map_lineage_time(spark: SparkSession, source: SourceInput) -> DataFrame:
    """Emit a timestamp triple for each lineage record that references a notebook, statement or flow."""
    return _run_mappings(spark, source, *definitions.LINEAGE_TIMES)


def map_custom_columns(
    spark: SparkSession,
    source: SourceInput,
    mapping: Mapping = definitions.STATEMENT_DETAILS,
) -> DataFrame:
    """Register a custom mapping as a view named after the mapping, and return that view.

    The default maps each statement's status, text, duration, cache use and start time. Pass the same
    mapping to ``build_graph(include=...)`` to include it in the stored graph.
    """
    MappedGraph(open_sources(spark, source), [mapping]).create_views()
    return spark.table(mapping.name)

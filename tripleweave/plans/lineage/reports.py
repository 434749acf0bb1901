"""Reports on direct (single-hop) lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    size,
    sort_array,
)

from tripleweave.operators.changelog import join_as_of
from tripleweave.operators.joins import key_hash, skew_join
from tripleweave.operators.mapping import SPO, get_source_fields, map_rows
from tripleweave.plans.inputs import GraphInput, SourceInput, open_graph
from tripleweave.plans.lineage.records import build_not_null_filter, get_lineage_edges
from tripleweave.plans.mappings.definitions import (
    LINEAGE,
    READ_PREDICATES,
    WRITE_PREDICATES,
)
from tripleweave.sources import open_sources
from tripleweave.sources.schemas import (
    SOURCE_TABLE_KEY,
    STATEMENT_KEY,
    TARGET_TABLE_KEY,
)


def table_dependencies(spark: SparkSession, source: SourceInput) -> DataFrame:
    """List direct source-to-target table dependencies, which the graph's read and write links do not preserve.

    Returns ``source_iri, target_iri, records, last_seen, crosses_catalog``.
    """
    sources = open_sources(spark, source)
    return (
        sources.read(
            "table_lineage",
            *SOURCE_TABLE_KEY,
            *TARGET_TABLE_KEY,
            "record_id",
            "event_time",
        )
        .filter(build_not_null_filter(*SOURCE_TABLE_KEY, *TARGET_TABLE_KEY))
        .groupBy(*SOURCE_TABLE_KEY, *TARGET_TABLE_KEY)
        .agg(
            count_distinct("record_id").alias("records"),
            F.max("event_time").alias("last_seen"),
        )
        .select(
            sources.ns.node("table", *SOURCE_TABLE_KEY).alias("source_iri"),
            sources.ns.node("table", *TARGET_TABLE_KEY).alias("target_iri"),
            "records",
            "last_seen",
            expr("source_table_catalog != target_table_catalog AS crosses_catalog"),
        )
    )


def lineage_edge_history(spark: SparkSession, source: SourceInput) -> DataFrame:
    """Summarize when and how often each read and write link in the graph was observed.

    Returns ``s, p, o, records, active_days, first_seen, last_seen``.
    """
    sources = open_sources(spark, source)
    lineage = sources.read(
        "table_lineage", *get_source_fields(LINEAGE), "record_id", "event_time"
    )
    return (
        map_rows(lineage, LINEAGE, sources.ns, keep=["record_id", "event_time"])
        .select(*SPO, "record_id", "event_time")
        .distinct()
        .groupBy(key_hash(*SPO), *SPO)
        .agg(
            count("*").alias("records"),
            size(collect_set(col("event_time").cast("date")))
            .cast("long")
            .alias("active_days"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
        .select(*SPO, "records", "active_days", "first_seen", "last_seen")
    )


def mint_job_task_iris(spark: SparkSession, source: SourceInput) -> DataFrame:
    """Generate an IRI for each job and task in the lineage records, for other mappings to link to.

    Returns ``iri, kind`` and the number of ``records`` that reference it.
    """
    sources = open_sources(spark, source)
    job_key = ("workspace_id", "entity_metadata.job_info.job_id")
    task_key = (*job_key, "entity_metadata.job_info.task_key")
    job_iri = sources.ns.node("job", *job_key)
    task_iri = sources.ns.node("task", *task_key)
    return (
        sources.read("table_lineage", *task_key, "record_id")
        .filter(build_not_null_filter(*job_key))
        .select(explode(array(job_iri, task_iri)).alias("iri"), "record_id")
        .filter("iri IS NOT NULL")
        .groupBy("iri")
        .agg(count_distinct("record_id").alias("records"))
        .select("iri", sources.ns.kind_of("iri").alias("kind"), "records")
    )


def multi_writer_tables(spark: SparkSession, source: GraphInput) -> DataFrame:
    """Find tables written by multiple notebooks or flows.

    Statements are excluded because each run would count as a new writer.
    Returns ``table_iri, writer_count`` and the sorted ``writers``.
    """
    return (
        open_graph(spark, source)
        .triples(["notebookWriteTable", "pipelineWriteTable"])
        .groupBy(col("o").alias("table_iri"))
        .agg(
            count("*").alias("writer_count"),
            sort_array(collect_list("s")).alias("writers"),
        )
        .filter("writer_count > 1")
    )


def cross_workspace_sharing(spark: SparkSession, source: SourceInput) -> DataFrame:
    """Find workspaces that read tables written by another workspace.

    Returns ``writer_workspace_id, reader_workspace_id``, the ``table_count`` of shared tables and the
    ``reader_count`` of notebooks, statements and flows that depend on those tables.
    """
    sources = open_sources(spark, source)
    lineage = sources.read("table_lineage", *get_source_fields(LINEAGE))

    def get_accesses(predicates: tuple[str, ...]) -> DataFrame:
        mappings = [mapping.only(sources.ns, predicates) for mapping in LINEAGE]
        return map_rows(lineage, mappings, sources.ns, keep=["workspace_id"])

    writers = (
        get_accesses(WRITE_PREDICATES)
        .selectExpr("o", "workspace_id AS writer_workspace_id")
        .distinct()
    )
    readers = (
        get_accesses(READ_PREDICATES)
        .selectExpr("o", "workspace_id AS reader_workspace_id", "s")
        .distinct()
    )
    return (
        skew_join(readers, writers, "o")
        .filter("writer_workspace_id != reader_workspace_id")
        .groupBy("writer_workspace_id", "reader_workspace_id")
        .agg(
            count_distinct("o").alias("table_count"),
            count_distinct("s").alias("reader_count"),
        )
    )


def stale_tables(spark: SparkSession, source: SourceInput) -> DataFrame:
    """Find tables whose last write is older than that of a direct upstream table.

    Returns ``table_iri, last_write, newer_sources, newest_source_write``.
    """
    sources = open_sources(spark, source)
    last_writes = (
        sources.read("table_lineage", *TARGET_TABLE_KEY, "event_time")
        .filter(build_not_null_filter(*TARGET_TABLE_KEY))
        .groupBy(*TARGET_TABLE_KEY)
        .agg(F.max("event_time").alias("time"))
        .select(sources.ns.node("table", *TARGET_TABLE_KEY), "time")
    )
    edges = skew_join(
        get_lineage_edges(sources), last_writes.toDF("src", "source_write"), "src"
    )
    return (
        skew_join(edges, last_writes.toDF("dst", "last_write"), "dst")
        .filter("source_write > last_write")
        .groupBy(col("dst").alias("table_iri"), "last_write")
        .agg(
            count("*").alias("newer_sources"),
            F.max("source_write").alias("newest_source_write"),
        )
    )


def get_statement_runtime_versions(
    spark: SparkSession, source: SourceInput
) -> DataFrame:
    """Look up the cluster's runtime version as of the start time of each statement run on a cluster.

    Returns ``workspace_id, statement_id, query_iri, cluster_iri, dbr_version, version_time``; the last
    two are null if the cluster has no version recorded by that time.
    """
    sources = open_sources(spark, source)
    cluster_key = ("workspace_id", "cluster_id")
    statements = (
        sources.read(
            "query_history",
            *STATEMENT_KEY,
            "compute.cluster_id",
            "compute.warehouse_id",
            "start_time",
        )
        .filter("compute.cluster_id IS NOT NULL AND compute.warehouse_id IS NULL")
        .select(*STATEMENT_KEY, "compute.cluster_id", "start_time")
        .distinct()
    )
    return join_as_of(
        statements,
        sources.read(
            "cluster_changes",
            *cluster_key,
            "change_time",
            "cluster_name",
            "dbr_version",
        ),
        cluster_key,
        event_time="start_time",
        version_time="change_time",
        values=["cluster_name", "dbr_version"],
    ).select(
        *STATEMENT_KEY,
        sources.ns.node("query", *STATEMENT_KEY).alias("query_iri"),
        sources.ns.node("cluster", *cluster_key).alias("cluster_iri"),
        "dbr_version",
        col("change_time").alias("version_time"),
    )

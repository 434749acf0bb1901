"""Readers for raw lineage and query history that keep the source-target pairs and timestamps the graph drops."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripleweave.operators.joins import never_broadcast, skew_join
from tripleweave.sources import Sources
from tripleweave.sources.schemas import (
    LISTED_TABLE_KEY,
    SOURCE_TABLE_KEY,
    STATEMENT_KEY,
    TARGET_TABLE_KEY,
)


def get_lineage_edges(sources: Sources, *columns: str) -> DataFrame:
    """Return distinct ``src, dst`` table IRIs plus ``columns`` for records with complete source and target keys."""
    return (
        sources.read("table_lineage", *SOURCE_TABLE_KEY, *TARGET_TABLE_KEY, *columns)
        .select(*SOURCE_TABLE_KEY, *TARGET_TABLE_KEY, *columns)
        .filter(build_not_null_filter(*SOURCE_TABLE_KEY, *TARGET_TABLE_KEY))
        .distinct()
        .select(
            sources.ns.node("table", *SOURCE_TABLE_KEY).alias("src"),
            sources.ns.node("table", *TARGET_TABLE_KEY).alias("dst"),
            *columns,
        )
    )


def get_tables_by_type(sources: Sources, table_type: str) -> DataFrame:
    """Return the IRI of each listed table of the given type, as ``node``."""
    tables = sources.read("info_tables", *LISTED_TABLE_KEY, "table_type").filter(
        col("table_type") == table_type
    )
    return tables.select(
        sources.ns.node("table", *LISTED_TABLE_KEY).alias("node")
    ).distinct()


def user_reads(sources: Sources, *statement_columns: str) -> DataFrame:
    """Return table reads with a known user: ``user_id``, the statement and source table keys, and ``event_time``.

    Also includes ``statement_columns`` from the query history. Lineage records are not deduplicated.
    """
    columns = *STATEMENT_KEY, *SOURCE_TABLE_KEY, "event_time"
    reads = (
        sources.read("table_lineage", *columns)
        .select(*columns)
        .filter(build_not_null_filter(*SOURCE_TABLE_KEY))
    )
    statements = (
        sources.read(
            "query_history", *STATEMENT_KEY, "executed_by_user_id", *statement_columns
        )
        .select(
            *STATEMENT_KEY,
            col("executed_by_user_id").alias("user_id"),
            *statement_columns,
        )
        .filter("user_id IS NOT NULL")
    )
    return skew_join(reads, never_broadcast(statements.distinct()), STATEMENT_KEY)


def build_not_null_filter(*columns: str) -> str:
    """Build a SQL not-null filter on ``columns`` that, unlike ``dropna``, is pushed down to the file scan."""
    return " AND ".join(f"{name} IS NOT NULL" for name in columns)

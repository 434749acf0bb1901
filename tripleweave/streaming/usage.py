"""Streaming aggregations of table usage. Each job returns its stored result once the streams have caught up."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by

from tripleweave.functions.iri import encode_segments, iri_template
from tripleweave.plans.inputs import SourceInput
from tripleweave.plans.lineage.records import build_not_null_filter
from tripleweave.sources import open_sources
from tripleweave.sources.schemas import (
    SOURCE_TABLE_KEY,
    STATEMENT_KEY,
    TARGET_TABLE_KEY,
)
from tripleweave.streaming.runner import StreamOptions, append_changelog


def stream_table_activity(
    spark: SparkSession,
    source: SourceInput,
    output: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Count read and write lineage records per table and day.

    Records are deduplicated and counted by event date, however late they arrive. Each micro-batch stores the updated
    totals for the affected days. Returns ``table_iri, activity_date, read_records, write_records``.
    """
    sources = open_sources(spark, source)
    group_keys = ("table_iri", "activity_date")
    count_cols = ("read_records", "write_records")
    totals_df = (
        options.read(
            sources,
            "table_lineage",
            ["record_id", "event_time", *SOURCE_TABLE_KEY, *TARGET_TABLE_KEY],
        )
        .select(
            "record_id",
            col("event_time").cast("date").alias("activity_date"),
            sources.ns.node("table", *SOURCE_TABLE_KEY).alias("read"),
            sources.ns.node("table", *TARGET_TABLE_KEY).alias("written"),
        )
        .dropDuplicates(["record_id"])
        .selectExpr(
            "*",
            "stack(2, read, 1L, 0L, written, 0L, 1L) AS (table_iri, read_records, write_records)",
        )
        .filter("table_iri IS NOT NULL")
        .groupBy(*group_keys)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    changelog_df = append_changelog(
        totals_df,
        "update",
        "table_activity",
        output,
        options.sized_for(sources, "table_lineage"),
    )
    return changelog_df.groupBy(*group_keys).agg(
        *(max_by(name, "batch").alias(name) for name in count_cols)
    )


def stream_user_reads(
    spark: SparkSession,
    source: SourceInput,
    output: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Join the query history and lineage streams to track table reads per user.

    Either side of the join may arrive arbitrarily late. Each micro-batch stores its delta to the totals. Returns
    ``user_iri, table_iri, statements, first_read, last_read``.
    """
    sources = open_sources(spark, source)
    options = options.sized_for(sources, "query_history", "table_lineage")
    # The join's state schema must not change, so keep the join keys non-nullable even when one side has no rows yet.
    join_keys = [coalesce(name, lit("")).alias(name) for name in STATEMENT_KEY]
    statements_df = (
        options.read(sources, "query_history", [*STATEMENT_KEY, "executed_by_user_id"])
        .filter("executed_by_user_id IS NOT NULL")
        .select(*join_keys, "executed_by_user_id")
        .dropDuplicates()
    )
    reads_df = (
        options.read(
            sources, "table_lineage", [*STATEMENT_KEY, *SOURCE_TABLE_KEY, "event_time"]
        )
        .filter(build_not_null_filter("statement_id", *SOURCE_TABLE_KEY))
        .select(*join_keys, *SOURCE_TABLE_KEY, "event_time")
    )
    # Split each joined row in two. One has the statement key and is deduplicated to count the statement once per table.
    # The other has only the event time, so the statement IDs, which compress poorly, are not shuffled twice.
    stack_expr = "stack(2, workspace_id, statement_id, NULL, NULL, NULL, event_time) AS (workspace_id, statement_id, time)"
    joined_df = (
        reads_df.select(
            *STATEMENT_KEY,
            encode_segments(*SOURCE_TABLE_KEY).alias("table_path"),
            "event_time"
        )
        .join(statements_df, list(STATEMENT_KEY))
        .selectExpr("executed_by_user_id", "table_path", stack_expr)
        .dropDuplicates()
        .selectExpr(
            "*",
            "bigint(statement_id IS NOT NULL) AS statements",
            "time AS first_read",
            "time AS last_read",
        )
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return _aggregate_reads(batch_df, "executed_by_user_id", "table_path").select(
            sources.ns.node("user", "executed_by_user_id").alias("user_iri"),
            iri_template(sources.ns.term("table/"), "table_path").alias("table_iri"),
            "statements",
            "first_read",
            "last_read",
        )

    return _aggregate_reads(
        append_changelog(
            joined_df, "append", "user_reads", output, options, aggregate_batch
        ),
        "user_iri",
        "table_iri",
    )


def _aggregate_reads(reads_df: DataFrame, user_col: str, table_col: str) -> DataFrame:
    return reads_df.groupBy(user_col, table_col).agg(
        F.sum("statements").alias("statements"),
        F.min("first_read").alias("first_read"),
        F.max("last_read").alias("last_read"),
    )

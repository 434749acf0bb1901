"""Incrementally refresh a stored graph without a full rebuild."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, max_by, min_by, xxhash64

from tripleweave.functions.text import sql_string
from tripleweave.operators.frames import constant_table
from tripleweave.operators.graph import MappedGraph, graph_changes
from tripleweave.operators.mapping import TRIPLE_COLUMNS, TRIPLE_SCHEMA
from tripleweave.plans.inputs import SourceInput
from tripleweave.plans.mappings.definitions import DEFAULT_MAPPINGS
from tripleweave.sources import Sources, open_sources
from tripleweave.sources.periods import filter_logs_before, filter_logs_since
from tripleweave.storage.batches import BatchTable
from tripleweave.storage.tables import resolve_output_root

# The two large sources. Both are append-only, and no row supersedes another.
EVENT_LOGS = ("table_lineage", "query_history")

_EVENT_MAPPINGS = [
    mapping for mapping in DEFAULT_MAPPINGS if mapping.source in EVENT_LOGS
]
_OTHER_MAPPINGS = [
    mapping for mapping in DEFAULT_MAPPINGS if mapping.source not in EVENT_LOGS
]
_FILE_SCHEMA = "path string, size bigint, modified bigint"

# Hash buckets per predicate, kept small enough to broadcast the bucket ids for all event log predicates.
_SLOTS = 2**14


class RefreshableGraph:
    """A set of triples, stored as a change log of the inserts and deletes from each refresh.

    The event logs account for nearly all triples, so a refresh maps only their new rows. The other sources can
    change arbitrarily, so their triples are fully diffed against the small partition previously derived from them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._changes = BatchTable(
            spark,
            f"{folder}/changes",
            f"{TRIPLE_SCHEMA}, is_deletion boolean, label string, part string",
        )
        self._merged_files = BatchTable(spark, f"{folder}/merged_files", _FILE_SCHEMA)

    def is_empty(self) -> bool:
        return not self._changes.batches()

    def read(self) -> DataFrame:
        """Return the distinct triples, with the label of the merge that added each one in ``added_by``.

        Triples are unique within a merge and rarely duplicated across merges. They are hashed into buckets per
        predicate, and only the buckets that contain duplicate hashes are shuffled and deduplicated.
        """
        events = (
            self._changes.read()
            .filter("part = 'events'")
            .withColumn("hash", xxhash64(*TRIPLE_COLUMNS))
        )
        bucket = expr(f"bigint(predicate) * {_SLOTS} + pmod(hash, {_SLOTS})")
        events = events.withColumn("predicate", F.hash("p"))
        duplicate_hashes = (
            events.groupBy("predicate", "hash").count().filter("count > 1")
        )
        duplicate_buckets = broadcast(
            duplicate_hashes.select(bucket.alias("slot")).distinct()
        )
        unique, candidates = (
            events.withColumn("slot", bucket).join(duplicate_buckets, "slot", how)
            for how in ("left_anti", "left_semi")
        )
        deduplicated = candidates.groupBy(*TRIPLE_COLUMNS).agg(
            min_by("label", "batch").alias("added_by")
        )
        return deduplicated.union(unique.select(*TRIPLE_COLUMNS, "label")).union(
            self._descriptions()
        )

    def merge(self, sources: Sources, label: str | None) -> None:
        """Append the given event log rows and sync the remaining triples with the other sources, in one batch.

        Late-arriving and previously merged rows are allowed.
        """
        batch_id = _next_batch(self._changes)
        events = (
            MappedGraph(sources, _EVENT_MAPPINGS)
            .triples()
            .selectExpr(*TRIPLE_COLUMNS, "false AS is_deletion", "'events' AS part")
        )
        diff = graph_changes(
            self._descriptions(), MappedGraph(sources, _OTHER_MAPPINGS).rows()
        )
        changes = events.union(
            diff.selectExpr(
                *TRIPLE_COLUMNS, "change_kind = 'removed'", "'descriptions'"
            )
        )
        self._changes.append(
            changes.withColumn("label", lit(label).cast("string")),
            batch_id,
            partition_by=["part"],
        )

    def unmerged(self, sources: Sources) -> tuple[Sources, list[tuple]]:
        """Filter the event logs to new or rewritten files not yet recorded by :meth:`mark_merged`.

        Returns the filtered sources and those files. Logs that are not file-based are left unfiltered.
        """
        filtered_logs, files = {}, []
        for name in filter(sources.is_in_files, EVENT_LOGS):
            current_files = sources[name].selectExpr(
                "_metadata.file_path",
                "_metadata.file_size",
                "unix_micros(_metadata.file_modification_time)",
            )
            new_files = (
                current_files.distinct()
                .subtract(self._merged_files.read().drop("batch"))
                .collect()
            )
            paths = ", ".join(
                ["NULL", *(sql_string(file.file_path) for file in new_files)]
            )
            filtered_logs[name] = sources[name].filter(
                f"_metadata.file_path IN ({paths})"
            )
            files += new_files
        return sources.replace(**filtered_logs), files

    def mark_merged(self, files: Sequence[tuple]) -> None:
        """Record files as merged. Call this after the merge, so a failure in between only causes reprocessing."""
        self._merged_files.append(
            constant_table(self._changes.spark, files, _FILE_SCHEMA),
            _next_batch(self._merged_files),
        )

    def _descriptions(self) -> DataFrame:
        return (
            self._changes.read()
            .filter("part = 'descriptions'")
            .groupBy(*TRIPLE_COLUMNS)
            .agg(
                max_by("is_deletion", "batch").alias("is_deleted"),
                max_by("label", "batch").alias("added_by"),
            )
            .filter("NOT is_deleted")
            .drop("is_deleted")
        )


def _next_batch(table: BatchTable) -> int:
    return max(table.batches(), default=-1) + 1


def refresh_graph(
    spark: SparkSession,
    source: SourceInput,
    output: str | None = None,
    cutoff: str = "2026-03-15 00:00:00",
) -> DataFrame:
    """Merge all new and changed source data into the graph stored under ``refreshed_graph``.

    If the graph is empty, it is first bootstrapped from the rows dated before ``cutoff``. After that, rows
    count as new based on arrival, regardless of event time. Returns the stored triples, with ``is_new`` true for
    those added by a refresh with this ``cutoff``.
    """
    sources = open_sources(spark, source)
    MappedGraph(sources, DEFAULT_MAPPINGS).require_columns()
    graph = RefreshableGraph(
        spark, f"{resolve_output_root(spark, output)}/refreshed_graph"
    )
    pending_sources, files = graph.unmerged(sources)
    if graph.is_empty():
        graph.merge(filter_logs_before(pending_sources, cutoff), label=None)
        pending_sources = filter_logs_since(pending_sources, cutoff, EVENT_LOGS)
    graph.merge(pending_sources, label=cutoff)
    graph.mark_merged(files)
    return graph.read().select(
        *TRIPLE_COLUMNS, col("added_by").eqNullSafe(cutoff).alias("is_new")
    )

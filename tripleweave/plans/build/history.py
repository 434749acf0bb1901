"""Graph history: SCD Type 2 validity intervals for warehouse, cluster and flow triples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, isnull, lit, struct, when

from tripleweave.operators.changelog import latest_per_key, with_adjacent_value
from tripleweave.operators.frames import union_all
from tripleweave.operators.mapping import SPO, TRIPLE_COLUMNS, Mapping
from tripleweave.plans.inputs import SourceInput
from tripleweave.plans.mappings import definitions
from tripleweave.sources import Sources, open_sources
from tripleweave.storage.scratch import materialize, scratch_scope
from tripleweave.storage.tables import save_table

_CHANGE_LOGS = (
    (definitions.WAREHOUSES, definitions.WAREHOUSE_ORDER),
    (definitions.CLUSTERS, definitions.CLUSTER_ORDER),
    (definitions.FLOWS, definitions.FLOW_ORDER),
)


def build_graph_history(
    spark: SparkSession,
    source: SourceInput,
    output: str | None = None,
    table: str = "triples_history",
) -> DataFrame:
    """Write validity intervals for change log triples, for point-in-time lookups of names, owners or runtimes.

    Returns ``s, p, o, o_is_iri, valid_from, valid_to``, clustered by ``s, p, o``. An interval ends at the first
    version with a different value, a null or a deletion; ``valid_to`` is exclusive, and null for current triples.
    Versions without a timestamp are ignored. Timestamp ties go to a deletion if there is one, and otherwise to the
    version whose values sort highest.
    """
    sources = open_sources(spark, source)
    partition_cols = ["s", "p"]
    with scratch_scope():
        versions = materialize(
            union_all(
                _unpivot_versions(sources, mapping, order_cols)
                for mapping, order_cols in _CHANGE_LOGS
            )
        )
        with_previous = with_adjacent_value(
            versions, partition_cols, "valid_from", "o", "previous"
        )
        changes = materialize(
            with_previous.filter("o IS DISTINCT FROM previous").select(
                *TRIPLE_COLUMNS, "valid_from"
            )
        )
        intervals = with_adjacent_value(
            changes.withColumn("begins", col("valid_from")),
            partition_cols,
            "valid_from",
            "begins",
            "valid_to",
            later=True,
        )
        history = intervals.filter("o IS NOT NULL").drop("begins")
        return save_table(
            history,
            table,
            output,
            "When each triple about compute and flows held",
            cluster_by=SPO,
        )


def _unpivot_versions(
    sources: Sources, mapping: Mapping, order_cols: Sequence[str]
) -> DataFrame:
    """Return one row per version and predicate, with a null ``o`` for missing values and deletions."""
    ns = sources.ns
    change_log = sources.read(
        mapping.source, *mapping.subject.inputs, *order_cols, "delete_time"
    )
    versions = latest_per_key(
        change_log.withColumn("s", mapping.subject.column(ns)),
        ["s", "change_time"],
        ["delete_time", *order_cols],
    )
    property_structs = [
        struct(
            lit(ns.term(predicate)).alias("p"),
            when(isnull("delete_time"), term.column(ns).cast("string")).alias("o"),
            lit(term.is_iri).alias("o_is_iri"),
        )
        for predicate, term in mapping.pairs()
    ]
    return versions.filter("change_time IS NOT NULL").select(
        "s", inline(array(*property_structs)), col("change_time").alias("valid_from")
    )

"""Approximate graph statistics. Each task builds its sketches locally, so only sketches are shuffled."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    trunc,
    xxhash64,
)

from tripleweave.operators.mapping import get_source_fields, map_rows
from tripleweave.plans.inputs import GraphInput, SourceInput, open_graph
from tripleweave.plans.mappings.definitions import LINEAGE, READ_PREDICATES
from tripleweave.sources import open_sources
from tripleweave.storage.tables import save_table

# HyperLogLog sketches have 2 ** 14 registers: at most 16 KiB, for a standard error of 0.8%.
_LOG_REGISTERS = 14

# Graph-wide sketches use two-stage aggregation; the first stage buckets input partitions into this many groups.
_MERGE_GROUPS = 256


def _merge_group_id() -> Column:
    return pmod(spark_partition_id(), lit(_MERGE_GROUPS))


def approx_predicate_cardinalities(
    spark: SparkSession, source: GraphInput
) -> DataFrame:
    """Estimate distinct counts per predicate, to size a triplestore without deduplicating first.

    Returns ``p``, its exact ``row_count``, and ``triples_estimate, subjects_estimate, objects_estimate``.
    """
    # Hash values first, because the sketch would otherwise skip empty string literals.
    hash_exprs = {
        "triples": xxhash64("s", "o"),
        "subjects": xxhash64("s"),
        "objects": xxhash64("o"),
    }
    return (
        open_graph(spark, source)
        .rows()
        .groupBy("p", _merge_group_id())
        .agg(
            count("*").alias("row_count"),
            *(
                hll_sketch_agg(expr, _LOG_REGISTERS).alias(name)
                for name, expr in hash_exprs.items()
            ),
        )
        .groupBy("p")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_estimate")
                for name in hash_exprs
            ),
        )
    )


def approx_hub_nodes(
    spark: SparkSession, source: GraphInput, share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter nodes by incoming link count, including duplicates, in a single pass.

    Nodes with at least ``share`` of all links are always reported; nodes below ``share / 2`` never are. Returns
    ``node_iri, links_estimate``, with an absolute error below ``share / 8`` of the total link count.
    """
    # A frequent-items sketch that tracks k items has an error of at most 3.5 / k of its input size.
    max_items_tracked = math.ceil(8 * 3.5 / share)
    return (
        open_graph(spark, source)
        .links(repeats=True)
        .groupBy(_merge_group_id())
        .agg(
            count("*").alias("links"),
            F.expr(f"approx_top_k_accumulate(o, {max_items_tracked}) AS sketch"),
        )
        # Group by a constant so that a graph without links yields no rows instead of failing the merge.
        .groupBy(lit("all"))
        .agg(
            F.sum("links").alias("links"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .selectExpr(
            "links", f"inline(approx_top_k_estimate(sketch, {max_items_tracked}))"
        )
        .filter(col("count") >= 0.75 * share * col("links"))
        .selectExpr("item AS node_iri", "count AS links_estimate")
    )


def approx_degree_quantiles(spark: SparkSession, source: GraphInput) -> DataFrame:
    """Estimate in-degree quantiles per predicate to measure skew across link targets.

    A target's degree is its number of distinct subjects. Returns ``p, targets, p50, p90, p99, max_degree``;
    each quantile has a rank error of at most 0.01% of the target count.
    """
    degrees = (
        open_graph(spark, source)
        .links()
        .groupBy("p", "o")
        .agg(count("*").alias("degree"))
    )
    return (
        degrees.groupBy("p")
        .agg(
            count("*").alias("targets"),
            percentile_approx("degree", [0.5, 0.9, 0.99], 10_000).alias("quantiles"),
            F.max("degree").alias("max_degree"),
        )
        .selectExpr(
            "p",
            "targets",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
            "max_degree",
        )
    )


def approx_table_readers(
    spark: SparkSession,
    source: SourceInput,
    output: str | None = None,
    table: str = "reader_sketches",
) -> DataFrame:
    """Save monthly HyperLogLog sketches of each table's readers and estimate distinct reader counts from them.

    Returns ``table_iri, period, readers_estimate``; a period is a month such as ``2026-02``, or ``all``.
    """
    sources = open_sources(spark, source)
    mappings = [mapping.only(sources.ns, READ_PREDICATES) for mapping in LINEAGE]
    reads = map_rows(
        sources.read("table_lineage", *get_source_fields(mappings), "event_time"),
        mappings,
        sources.ns,
        keep=["event_time"],
    )
    monthly_sketches = reads.groupBy(
        col("o").alias("table_iri"),
        trunc(col("event_time").cast("date"), "month").alias("month"),
    ).agg(hll_sketch_agg("s", _LOG_REGISTERS).alias("readers"))
    return estimate_readers_from_sketches(
        save_table(
            monthly_sketches,
            table,
            output,
            "Sketches of each table's readers per month",
        )
    )


def estimate_readers_from_sketches(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate each table's distinct readers per month and across all given months, without rescanning lineage."""
    period = explode(array(date_format("month", "yyyy-MM"), lit("all"))).alias("period")
    return (
        monthly_sketches.select("table_iri", period, "readers")
        .groupBy("table_iri", "period")
        .agg(hll_sketch_estimate(hll_union_agg("readers")).alias("readers_estimate"))
    )

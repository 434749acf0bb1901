"""Connected components for clustering near-duplicates. Nodes can be of any orderable type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from tripleweave.storage.scratch import Saved

# Pointer jumps per materialization. Duplicate clusters form shallow trees, so one write is usually enough.
_POINTER_JUMPS = 3


def component_roots(edges_df: DataFrame) -> Saved:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its connected component.

    Roots have no row of their own. Each iteration points every node at its smallest neighbour, flattens the
    resulting trees by pointer jumping, and keeps only the edges between different trees. Every two iterations
    at least halve the node count. High-degree nodes are skew-safe: rows are partially aggregated before the
    shuffle, and skewed joins can be split.
    """
    remaining_edges = Saved(_orient_links(edges_df))
    mappings = []
    while remaining_edges.count:
        mappings.append(
            _compress_paths(
                remaining_edges.rows.groupBy("node").agg(F.min("root").alias("root"))
            )
        )
        contracted_df = replace_with_roots(
            replace_with_roots(remaining_edges.rows, "node", mappings[-1]),
            "root",
            mappings[-1],
        )
        remaining_edges = Saved(
            _orient_links(contracted_df).distinct(), replaces=remaining_edges
        )
    if not mappings:
        return remaining_edges
    remaining_edges.release()
    return compose_roots(*mappings)


def replace_with_roots(df: DataFrame, column: str, roots: Saved) -> DataFrame:
    """Replace the nodes in ``column`` with their roots."""
    if not roots.count:
        return df
    lookup_df = roots.broadcast_if_small().select(
        col("node").alias(column), col("root").alias("_root")
    )
    return (
        df.join(lookup_df, column, "left")
        .withColumn(column, coalesce("_root", column))
        .select(*df.columns)
    )


def compose_roots(base_mapping: Saved, *later_mappings: Saved) -> Saved:
    """Compose node-to-root mappings, where each mapping merges the roots left by the previous ones."""
    non_empty_mappings = [roots for roots in later_mappings if roots.count]
    composed_df = base_mapping.rows.select("node", "root")
    for roots in non_empty_mappings:
        composed_df = replace_with_roots(composed_df, "root", roots).union(
            roots.rows.select("node", "root")
        )
    return (
        Saved(composed_df, replaces=base_mapping)
        if non_empty_mappings
        else base_mapping
    )


def _orient_links(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )


def _compress_paths(parents_df: DataFrame) -> Saved:
    pointers = Saved(parents_df)
    while True:
        compressed_df = pointers.rows
        for _ in range(_POINTER_JUMPS):
            compressed_df = replace_with_roots(
                compressed_df.withColumn("previous", col("root")), "root", pointers
            )
        pointers = Saved(
            compressed_df, replaces=pointers, moving=expr("count_if(root != previous)")
        )
        if not pointers.metrics["moving"]:
            return pointers

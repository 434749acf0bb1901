"""Connected and strongly connected components of a graph with randomly ordered integer node ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    struct,
    theta_intersection,
    theta_sketch_estimate,
    xxhash64,
)

from tripleweave.algorithms.edges import add_reverse_edges, join_endpoint_labels
from tripleweave.algorithms.propagation import (
    STRIDE,
    sketch_ancestors,
    propagate_by_hop,
)
from tripleweave.operators.frames import constant_table, union_all
from tripleweave.operators.joins import skew_join
from tripleweave.storage.scratch import Saved, materialize

# A sketch of 2 ** 5 hashes is enough to identify the small cycles typical of lineage graphs in one pass.
_LOG_SKETCH_SIZE = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a component ``label`` to each non-isolated ``node``, ignoring edge direction.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020):
    each node is relabelled with the smallest hash within a few hops, and nodes with the same label are merged.
    The graph shrinks by a constant factor per pass, regardless of path length or node degree. Hashing a
    64-bit integer is one-to-one, so labels of different components never collide.
    """
    label_mappings: list[Saved] = []
    remaining = Saved(edges.filter("src != dst"))
    while remaining.count:
        adjacency = remaining.rows.selectExpr(
            "stack(4, src, dst, dst, src, src, src, dst, dst) AS (src, dst)"
        )
        min_hashes = adjacency.groupBy(col("dst").alias("node")).agg(
            F.min(xxhash64("src")).alias("value")
        )
        label_mappings.append(
            Saved(
                propagate_by_hop(min_hashes, adjacency, col("value"), F.min, hops=3)[
                    -1
                ].toDF("node", "label")
            )
        )
        contracted = (
            join_endpoint_labels(remaining.rows, label_mappings[-1].rows)
            .selectExpr(
                "least(src_label, dst_label) AS src",
                "greatest(src_label, dst_label) AS dst",
            )
            .filter("src != dst")
            .distinct()
        )
        remaining = Saved(contracted, replaces=remaining)
    remaining.release()

    # A component that converged early is rehashed once for each later pass, like an isolated node.
    labels = constant_table(edges.sparkSession, [], "node bigint, label bigint")
    rehashed = col("label")
    for mapping in reversed(label_mappings):
        labels = skew_join(mapping.rows, labels.toDF("label", "final"), "label", "left")
        labels = labels.select("node", coalesce("final", rehashed).alias("label"))
        rehashed = xxhash64(rehashed)
    labels = materialize(labels)
    for mapping in label_mappings:
        mapping.release()
    return labels


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Assign mutually reachable nodes their smallest ``node`` as ``label``. Singleton components may be omitted.

    Each node gets a sketch (the few smallest hashes) of its ancestors and another of its descendants.
    A hash present in both belongs to the node's own component and identifies it. Nodes that differ in either
    sketch cannot share a component, so the edges between them are removed, and all remaining subgraphs are
    processed together in the next pass.
    """
    resolved = [constant_table(edges.sparkSession, [], "node bigint, witnesses binary")]
    remaining = Saved(_trim_acyclic_edges(edges.filter("src != dst")))
    while remaining.count:
        bidirectional_edges = add_reverse_edges(remaining.rows)
        nodes = bidirectional_edges.selectExpr(
            "forward", "explode(array(src, dst)) AS node"
        )
        sketches = sketch_ancestors(
            nodes, bidirectional_edges, _LOG_SKETCH_SIZE, by=["forward"]
        )
        ancestors = expr("min(value) FILTER (WHERE forward)")
        descendants = expr("min(value) FILTER (WHERE NOT forward)")
        signatures = sketches.groupBy("node").agg(
            struct(ancestors, descendants).alias("label"),
            theta_intersection(ancestors, descendants).alias("witnesses"),
        )
        is_resolved = theta_sketch_estimate("witnesses") > 0
        resolved.append(signatures.filter(is_resolved).drop("label"))

        unresolved_edges = join_endpoint_labels(
            remaining.rows, signatures.filter(~is_resolved)
        ).filter("src_label = dst_label")
        remaining = Saved(unresolved_edges.select("src", "dst"), replaces=remaining)
        if remaining.count:
            remaining = Saved(_trim_acyclic_edges(remaining.rows), replaces=remaining)

    members = union_all(resolved)
    labels = skew_join(
        members,
        members.groupBy("witnesses").agg(F.min("node").alias("label")),
        "witnesses",
    )
    return Saved(labels.drop("witnesses"), replaces=remaining).rows


def _trim_acyclic_edges(edges: DataFrame) -> DataFrame:
    """Keep edges with long walks into ``src`` and out of ``dst``. The rest, most lineage edges, are on no cycle."""
    bidirectional_edges = add_reverse_edges(edges)
    seeds = bidirectional_edges.selectExpr(
        "forward", "dst AS node", "0 AS value"
    ).distinct()
    frontier = propagate_by_hop(
        seeds, bidirectional_edges, col("value"), F.min, STRIDE, by=["forward"]
    )[-1]
    # Both semi joins read all of `frontier`, so Spark computes the traversal only once.
    for endpoint, forward in (("src", True), ("dst", False)):
        tagged_edges = edges.withColumn("forward", lit(forward))
        edges = skew_join(
            tagged_edges,
            frontier.withColumnRenamed("node", endpoint),
            ["forward", endpoint],
            "left_semi",
        )
    return edges.select("src", "dst")

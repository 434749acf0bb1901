"""Modularity-based community detection with parallel versions of the two Louvain phases (Blondel et al., 2008)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, sqrt, struct, xxhash64

from tripleweave.algorithms.edges import add_reverse_edges, join_endpoint_labels
from tripleweave.algorithms.numbering import NumberedGraph
from tripleweave.operators.joins import skew_join
from tripleweave.storage.scratch import Saved

# Percentage of nodes eligible to move in one pass. If all moved, neighbours could swap communities indefinitely.
_MOVABLE_NODE_PERCENT = 75


def detect_communities(graph: NumberedGraph, tolerance: float = 0.03) -> DataFrame:
    """Assign a community ``label`` to each ``node`` of an undirected graph with one edge per node pair.

    Each level merges communities with their best neighbour, then refines the result by moving individual nodes.
    This repeats while modularity increases and either phase could still add more than ``tolerance``. Only
    neighbours are merged, and all ties are broken by hash, so the result is deterministic.
    """
    if not graph.edge_count:
        return graph.nodes.selectExpr("node", "node AS label")
    degrees = (
        add_reverse_edges(graph.edges)
        .groupBy(col("src").alias("node"))
        .agg(F.count("*").alias("degree"))
    )
    labels = Saved(degrees.withColumn("label", col("node")))
    pairs = _score_community_pairs(graph, labels.rows)
    for level in count():
        can_merge = pairs.metrics["headroom"] > tolerance
        candidate = (
            _merge_with_best_neighbours(labels.rows, pairs.rows, 2.0 * graph.edge_count)
            if can_merge
            else None
        )
        if level > 0 or not candidate:
            candidate = Saved(
                _move_single_nodes(graph, (candidate or labels).rows, level),
                replaces=candidate,
            )
        modularity = pairs.metrics["modularity"]
        pairs = _score_community_pairs(graph, candidate.rows, replaces=pairs)
        modularity_gain = pairs.metrics["modularity"] - modularity
        if modularity_gain <= 1e-9:
            candidate.release()
            break
        labels.release()
        labels = candidate
        if not can_merge and modularity_gain <= tolerance:
            break
    pairs.release()
    return labels.rows.select("node", "label")


def _community_volumes(labels: DataFrame) -> DataFrame:
    """Return the volume (sum of node degrees) of each community."""
    return labels.groupBy("label").agg(F.sum("degree").cast("double").alias("volume"))


def _score_community_pairs(
    graph: NumberedGraph, labels: DataFrame, replaces: Saved | None = None
) -> Saved:
    """Compute the modularity ``gain`` and ``affinity`` of merging each pair of adjacent communities.

    Affinity is the gain normalized by community size, which keeps growth balanced. For a community paired
    with itself, the gain is its contribution to modularity. The metrics are the current ``modularity`` and
    ``headroom``, an upper bound on the gain from merging.
    """
    total_degree = 2.0 * graph.edge_count
    pairs = (
        join_endpoint_labels(graph.edges, labels)
        .selectExpr(
            "least(src_label, dst_label) AS src",
            "greatest(src_label, dst_label) AS dst",
            "1 AS links",
        )
        .union(labels.selectExpr("label", "label", "0"))
        .groupBy("src", "dst")
        .agg(F.sum("links").alias("links"))
    )
    volume_shares = _community_volumes(labels).select(
        "label", col("volume") / total_degree
    )
    for endpoint in ("src", "dst"):
        pairs = skew_join(
            pairs, volume_shares.toDF(endpoint, f"{endpoint}_share"), endpoint
        )
    expected_fraction = col("src_share") * col("dst_share")
    gain = (
        2 * col("links") / total_degree
        - expr("if(src = dst, 1, 2)") * expected_fraction
    )
    return Saved(
        pairs.select(
            "*", gain.alias("gain"), (gain / sqrt(expected_fraction)).alias("affinity")
        ),
        replaces,
        modularity=expr("sum(if(src = dst, gain, 0))"),
        headroom=expr("sum(if(src != dst AND gain > 0, gain, 0))"),
    )


def _merge_with_best_neighbours(
    labels: DataFrame, pairs: DataFrame, total_degree: float
) -> Saved:
    """Merge communities whose best-neighbour pointers lead to the same pair of mutual best neighbours.

    A pairwise gain may not hold for the whole group. A community therefore joins the group only if it retains
    over half of its pairwise gain; otherwise it becomes the root of the communities that point to it.
    """
    best_neighbours = (
        pairs.filter("src != dst AND gain > 0")
        .selectExpr(
            "*",
            "stack(2, src, src_share, dst, dst, dst_share, src) AS (label, share, ahead)",
        )
        .groupBy("label", "share")
        .agg(
            max_by(
                struct("ahead", "gain"), struct("affinity", xxhash64("src", "dst"))
            ).alias("best")
        )
        .select("label", "share", "best.*")
    )
    parents = skew_join(
        best_neighbours,
        best_neighbours.selectExpr("label AS ahead", "ahead AS further"),
        "ahead",
    ).selectExpr(
        "label",
        "share",
        "gain",
        "further = label AS is_mutual",
        "if(further = label, least(label, ahead), ahead) AS ahead",
    )
    candidate_groups = _resolve_leaders(parents)

    members = candidate_groups.rows.select("label", "leader")
    internal_pairs = join_endpoint_labels(
        pairs.filter("src != dst"), members.toDF("node", "label")
    ).filter("src_label = dst_label")
    edge_counts = (
        internal_pairs.selectExpr("explode(array(src, dst)) AS label", "links")
        .groupBy("label")
        .agg(F.sum("links").alias("links"))
    )
    group_shares = candidate_groups.rows.groupBy("leader").agg(
        F.sum("share").alias("crowd_share")
    )
    merge_condition = f"is_mutual OR 2 * (links / {total_degree} - share * (crowd_share - share)) > gain / 2"
    groups = _resolve_leaders(
        skew_join(
            candidate_groups.rows.join(edge_counts, "label"), group_shares, "leader"
        ).selectExpr("label", f"if({merge_condition}, ahead, label) AS ahead")
    )
    candidate_groups.release()
    merged = skew_join(labels, groups.rows, "label", "left")
    return Saved(
        merged.selectExpr("node", "degree", "coalesce(leader, label) AS label"),
        replaces=groups,
    )


def _resolve_leaders(parents: DataFrame) -> Saved:
    """Add the root of each ``label`` as ``leader`` by pointer jumping along ``ahead``. A root points to itself."""
    state = Saved(parents.withColumn("leader", col("ahead")))
    while True:
        updated = state.rows
        leader_lookup = state.broadcast_if_small().selectExpr("label AS via", "leader")
        for _ in range(3):
            updated = (
                updated.drop("via")
                .withColumnRenamed("leader", "via")
                .join(leader_lookup, "via")
            )
        state = Saved(updated, replaces=state, moving=expr("count_if(leader != via)"))
        if not state.metrics["moving"]:
            return state


def _move_single_nodes(
    graph: NumberedGraph, labels: DataFrame, level: int
) -> DataFrame:
    """Move each eligible node to the adjacent community that increases modularity the most, if any does."""
    neighbours = skew_join(
        add_reverse_edges(graph.edges), labels.selectExpr("node AS dst", "label"), "dst"
    )
    candidates = (
        neighbours.filter(
            f"pmod(xxhash64(src, {level}), 100) < {_MOVABLE_NODE_PERCENT}"
        )
        .selectExpr("src AS node", "label", "1 AS links")
        .union(labels.selectExpr("node", "label", "0"))
        .groupBy("node", "label")
        .agg(F.sum("links").alias("links"))
    )
    candidates = skew_join(
        skew_join(candidates, labels.withColumnRenamed("label", "own"), "node"),
        _community_volumes(labels),
        "label",
    )
    gain = expr(
        f"links - degree * (volume - if(label = own, degree, 0)) / {2.0 * graph.edge_count}"
    )
    best_label = max_by("label", struct(gain, col("label") == col("own"), "label"))
    return candidates.groupBy("node", "degree").agg(best_label.alias("label"))

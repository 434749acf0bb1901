"""Message passing along edges until convergence: distances, paths, arrival times and labels."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    struct,
    theta_sketch_agg,
    theta_union_agg,
    when,
)

from tripleweave.operators.frames import union_all
from tripleweave.operators.joins import skew_join
from tripleweave.storage.scratch import Saved

# Maximum hops between checkpoints. In between, a traversal cannot tell which nodes have converged and may
# propagate the entire state, so a large state is limited to as many hops as keep the total within STRIDE_BYTES.
STRIDE = 6
STRIDE_BYTES = 256 * 2**20
# Up to this size, re-aggregating the entire state is cheaper than filtering it to the keys that a step affects.
REGROUP_BYTES = 32 * 2**20

Combine = Callable[[Column], Column]


def propagate_by_hop(
    start: DataFrame,
    edges: DataFrame,
    message: Column,
    combine: Combine,
    hops: int,
    by: Sequence[str] = (),
) -> list[DataFrame]:
    """Return the aggregated messages after exactly 1, 2, ... ``hops`` hops, each as ``*by, node, value``.

    ``message`` computes the value sent along an edge from the source's ``value`` and the edge's own columns;
    nulls are dropped. ``combine`` aggregates each node's messages, with partial aggregation before the shuffle,
    so a hub produces one row per task. The ``by`` columns identify independent traversals, and any that are
    also present in ``edges`` become part of the join key.
    """
    edges = edges.withColumnRenamed("src", "node").filter("dst IS NOT NULL")
    join_keys = ["node", *(name for name in by if name in edges.columns)]
    message_columns = [*by, col("dst").alias("node"), message.alias("value")]
    agg_expr = combine(col("value")).alias("value")
    frontiers = [start]
    for _ in range(hops):
        messages = (
            skew_join(frontiers[-1], edges, join_keys)
            .select(*message_columns)
            .filter("value IS NOT NULL")
        )
        frontiers.append(messages.groupBy(*by, "node").agg(agg_expr))
    return frontiers[1:]


def propagate(
    seeds: DataFrame,
    edges: DataFrame,
    message: Column,
    combine: Combine = F.min,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate each node's seed value with all messages that reach it over any number of hops.

    See :func:`propagate_by_hop` for the arguments. ``combine`` must be idempotent, like ``min``.
    Only nodes updated by the last hop send messages, so cycles terminate; self-loops are ignored. ``edges``
    is read many times and should be materialized.

    Each step checkpoints only the values that it improved. Checkpoints are compacted whenever they have grown
    fourfold, so total writes scale with the size of the result rather than the depth of the graph. When its
    messages are small enough to broadcast, a step shuffles only the state rows that they could update.
    """
    value, age = col("value"), col("age")
    edges = edges.filter("src != dst")

    def tag_with_age(dfs: Sequence[DataFrame], steps_ago: int) -> list[DataFrame]:
        return [
            df.select(*by, "node", "value", lit(steps_ago).alias("age")) for df in dfs
        ]

    def improves_on(is_older: Column) -> Column:
        return ~combine(value).eqNullSafe(combine(when(is_older, value)))

    def merge_checkpoints(checkpoints: Sequence[Saved]) -> DataFrame:
        return (
            union_all(tag_with_age([checkpoint.rows for checkpoint in checkpoints], 2))
            .groupBy(*by, "node")
            .agg(combine(value).alias("value"))
        )

    checkpoints = []
    pending = [seeds]
    frontier = seeds
    hops = 2
    state_bytes = 0
    while True:
        *earlier_hops, last_hop = propagate_by_hop(
            frontier, edges, message, combine, hops, by
        )
        messages = union_all(
            tag_with_age(pending + earlier_hops, 1) + tag_with_age([last_hop], 0)
        )
        saved_messages = None
        state_dfs = tag_with_age([checkpoint.rows for checkpoint in checkpoints], 2)
        should_compact = len(checkpoints) > 1 and state_bytes > 4 * checkpoints[0].bytes
        if (
            state_bytes > REGROUP_BYTES
            and checkpoints[-1].is_small()
            and not should_compact
        ):
            saved_messages = Saved(messages)
            messages = saved_messages.rows
            state_dfs = [_touched(union_all(state_dfs), saved_messages, [*by, "node"])]
        merged = (
            union_all([*state_dfs, messages])
            .groupBy(*by, "node")
            .agg(
                combine(value).alias("value"),
                improves_on(age > 1).alias("improved"),
                improves_on(age > 0).alias("is_frontier"),
            )
        )
        checkpoint = Saved(
            merged if should_compact else merged.filter("improved"),
            saved_messages,
            frontier=count_if("is_frontier"),
        )
        while should_compact and checkpoints:
            checkpoints.pop().release()
        checkpoints.append(checkpoint)
        if not checkpoint.metrics["frontier"]:
            return (
                merge_checkpoints(checkpoints)
                if len(checkpoints) > 1
                else checkpoint.rows.select(*by, "node", "value")
            )
        pending = []
        frontier = checkpoint.rows.filter("is_frontier").select(*by, "node", "value")
        state_bytes = sum(checkpoint.bytes for checkpoint in checkpoints)
        hops = min(max(STRIDE_BYTES // state_bytes, 1), STRIDE)


def _touched(known: DataFrame, offers: Saved, keys: Sequence[str]) -> DataFrame:
    """Filter ``known`` to the keys present in ``offers``, or return all rows if the semi join would need a shuffle."""
    if not offers.is_small():
        return known
    message_keys = offers.broadcast_if_small().select(struct(*keys).alias("_wanted"))
    return known.join(message_keys, struct(*keys) == col("_wanted"), "left_semi")


def hop_counts(
    edges: DataFrame,
    sources: DataFrame,
    by: Sequence[str] = (),
    max_hops: int | None = None,
    length: Column | int = 1,
) -> DataFrame:
    """Return the minimum ``hops`` (at least one) from any ``node`` in ``sources`` to each reachable node.

    A source is returned only if a walk leads back to it. With ``by``, each group of sources is traversed
    independently. Each edge counts as ``length`` hops. A shallow search needs no checkpoint.
    """
    seeds = sources.select(*by, "node", lit(0).alias("value"))
    message = col("value") + length
    if max_hops is not None:
        message = when(message <= max_hops, message)
    if max_hops is not None and 0 < max_hops <= STRIDE:
        distances = union_all(
            propagate_by_hop(seeds, edges, message, F.min, max_hops, by)
        )
        return distances.groupBy(*by, "node").agg(F.min("value").alias("hops"))
    (first_hop,) = propagate_by_hop(seeds, edges, message, F.min, 1, by)
    return propagate(first_hop, edges, message, by=by).withColumnRenamed(
        "value", "hops"
    )


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``hops`` and the lexicographically smallest shortest ``path`` from any source to each reachable ``node``."""
    seeds = sources.selectExpr(
        "node", "struct(0 AS hops, array(node) AS path) AS value"
    )
    message = expr(
        "struct(value.hops + 1 AS hops, concat(value.path, array(dst)) AS path)"
    )
    return propagate(seeds, edges, message).select("node", "value.*")


def earliest_arrivals(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the earliest arrival ``time`` at each ``node``, where an edge can be traversed only at its own ``time``.

    ``sources`` has the columns ``node, time``. Consecutive edges may have equal times.
    """
    message = when(col("time") >= col("value"), col("time"))
    return propagate(
        sources.withColumnRenamed("time", "value"), edges, message
    ).withColumnRenamed("value", "time")


def depths(edges: DataFrame) -> DataFrame:
    """Return the length of the longest path to each ``node`` of a DAG, as ``depth``."""
    targets = edges.selectExpr("dst AS node").distinct()
    roots = (
        edges.selectExpr("src AS node").distinct().join(targets, "node", "left_anti")
    )
    max_depths = propagate(
        roots.withColumn("value", lit(0)), edges, col("value") + 1, F.max
    )
    return max_depths.withColumnRenamed("value", "depth")


def sketch_ancestors(
    nodes: DataFrame, edges: DataFrame, log_size: int, by: Sequence[str] = ()
) -> DataFrame:
    """Build a theta sketch of each ``node`` and all its ancestors, as ``value``.

    A sketch holds the ``2 ** log_size`` smallest hashes of its set, so equal sets have equal sketches.
    """
    seeds = nodes.groupBy(*by, "node").agg(
        theta_sketch_agg("node", log_size).alias("value")
    )
    return propagate(
        seeds, edges, col("value"), lambda sketch: theta_union_agg(sketch, log_size), by
    )

"""Node centrality measures: PageRank and estimated reach."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, theta_sketch_estimate

from tripleweave.algorithms.edges import reverse_edges
from tripleweave.algorithms.numbering import NumberedGraph
from tripleweave.algorithms.propagation import (
    STRIDE,
    sketch_ancestors,
    propagate_by_hop,
)
from tripleweave.operators.frames import union_all
from tripleweave.operators.joins import skew_join
from tripleweave.storage.scratch import Saved


def page_rank(
    graph: NumberedGraph, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``name`` by power iteration from uniform scores.

    Dangling nodes distribute their mass to all nodes, so in each iteration they and teleportation add the
    same amount to every node. A score is therefore a weighted sum of the damped mass that reaches its node
    in 0, 1, 2, ... hops. These walks need no global aggregate between hops and terminate where the graph is
    acyclic. The weights are then derived from the per-hop totals, because scores sum to 1 after each iteration.
    """
    transition_weights = graph.edges.groupBy("src").agg(
        (damping / count("*")).alias("share")
    )
    edges = Saved(skew_join(graph.edges, transition_weights, "src"))

    frontier = graph.nodes.select("node", lit(1.0).alias("value"), lit(0).alias("hops"))
    contributions, totals = [frontier], [float(graph.node_count)]
    while len(totals) <= iterations and totals[-1]:
        hop_range = range(len(totals), min(len(totals) + STRIDE, iterations + 1))
        hop_results = propagate_by_hop(
            frontier, edges.rows, col("value") * col("share"), F.sum, len(hop_range)
        )
        checkpoint = Saved(
            union_all(
                df.withColumn("hops", lit(hops))
                for hops, df in zip(hop_range, hop_results)
            ),
            **{
                f"total{hops}": expr(f"sum(if(hops = {hops}, value, 0))")
                for hops in hop_range
            },
        )
        contributions.append(checkpoint.rows)
        totals += [checkpoint.metrics[f"total{hops}"] or 0.0 for hops in hop_range]
        frontier = checkpoint.rows.filter(col("hops") == hop_range[-1])
    edges.release()

    weights: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            weight * total for weight, total in zip(weights, totals[1:])
        )
        weights.insert(0, (1 - propagated_mass) / max(graph.node_count, 1))

    score = F.sum(col("value") * lit(weights)[col("hops")]).alias("score")
    return graph.nodes.join(
        union_all(contributions).groupBy("node").agg(score), "node"
    ).select("name", "score")


def estimate_reach(graph: NumberedGraph, log_size: int = 11) -> DataFrame:
    """Estimate the number of other nodes reachable from each ``node``, as ``reach``.

    Enumerating reachable pairs can be quadratic, so each node instead keeps a sketch of the ``2 ** log_size``
    smallest hashes in its reachable set (Cohen, "Size-estimation framework", 1997). Smaller sets are
    counted exactly; larger ones have a relative standard error of ``2 ** (-log_size / 2)``.
    """
    sketches = sketch_ancestors(graph.nodes, reverse_edges(graph.edges), log_size)
    return sketches.select("node", (theta_sketch_estimate("value") - 1).alias("reach"))

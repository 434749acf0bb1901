"""Node embeddings by power iteration on a random projection, based on Chen et al., "FastRP", 2019."""

import math
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    size,
    sort_array,
    zip_with,
)

from tripleweave.algorithms import block_sums
from tripleweave.algorithms.block_sums import (
    sum_target_vectors,
    to_matrix,
    named,
    scatter,
)
from tripleweave.algorithms.numbering import NumberedGraph
from tripleweave.operators.joins import skew_join
from tripleweave.storage.scratch import Saved, materialize

# Approximate number of edges that a task aggregates in memory at once.
BLOCK_LINKS = 2**20

# Pickle by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(block_sums)


def embed_nodes(
    graph: NumberedGraph, dimensions: int = 32, iterations: int = 2
) -> DataFrame:
    """Compute a unit-length ``embedding`` for each ``name``. Nodes in the same neighbourhood get similar vectors.

    Edge targets are initialized with hash-derived sign vectors. In each iteration, every node sums the vectors
    of its targets, and every target then sums the vectors of its sources. Each target gets a self-loop,
    which couples its source and target roles, and all sums are L2-normalized, so a hub has no more weight
    than any other target.

    Nodes with similar targets are partitioned into the same block, where both sums are computed. A vector is
    therefore shuffled once per block that references its node rather than once per edge. Only supernodes, whose
    edges do not fit in a block, are aggregated edge by edge across all tasks.
    """
    edges, names = (
        graph.edges.filter("src != dst").selectExpr("src AS node", "dst"),
        graph.nodes,
    )
    links = edges.union(edges.select("dst").distinct().select("dst", "dst"))
    supernodes = Saved(
        edges.groupBy("node").count().filter(col("count") > BLOCK_LINKS).select("node")
    )
    if supernodes.count:
        supernode_links, supernode_names = (
            df.join(supernodes.broadcast_if_small(), "node", "left_semi")
            for df in (links, names)
        )
        links, names = (
            df.join(supernodes.broadcast_if_small(), "node", "left_anti")
            for df in (links, names)
        )
        supernode_links = materialize(supernode_links.distinct())
    blocks = _AdjacencyBlocks(
        links, names, graph.edge_count + graph.node_count, dimensions
    )
    targets = None

    for _ in range(iterations):
        messages = blocks.sweep(
            targets, scatter, "block long, dst long, vector array<float>"
        )
        if supernodes.count:
            supernode_messages = skew_join(
                supernode_links,
                _aggregate_target_vectors(supernode_links, targets, dimensions),
                "node",
            )
            messages = messages.unionByName(
                supernode_messages.drop("node"), allowMissingColumns=True
            )
        # Rows are already aggregated per block; another map-side combine would only widen them to double precision.
        targets = _sum_and_normalize(
            messages.repartition("dst"), "dst", dimensions, blocks=collect_set("block")
        )
        if supernodes.count:
            targets = materialize(targets)

    embeddings = blocks.sweep(
        targets,
        named,
        f"node long, name {dict(names.dtypes)['name']}, vector array<float>",
    )
    if supernodes.count:
        embeddings = embeddings.unionByName(
            supernode_names.join(
                _aggregate_target_vectors(supernode_links, targets, dimensions), "node"
            )
        )
    return embeddings.select(
        "name",
        coalesce("vector", _random_vector("node", dimensions)).alias("embedding"),
    )


def similarity(left: Column | str, right: Column | str) -> Column:
    """Return the cosine similarity of two unit-length embeddings."""
    return F.aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


class _AdjacencyBlocks:
    """Adjacency lists built from ``links`` and ``names`` (about ``num_rows`` in total), partitioned into blocks.

    Ids are hashes, so a node's smallest target id is a MinHash of its targets. This ``anchor`` determines its block.
    """

    def __init__(
        self, links: DataFrame, names: DataFrame, num_rows: int, dimensions: int
    ):
        num_blocks = max(
            math.ceil(num_rows / BLOCK_LINKS),
            links.sparkSession.sparkContext.defaultParallelism,
        )
        members = materialize(
            links.unionByName(names, allowMissingColumns=True)
            .repartition("node")
            .groupBy("node")
            .agg(
                F.max("name").alias("name"),
                sort_array(collect_set("dst")).alias("targets"),
            )
        ).withColumn("anchor", coalesce(array_min("targets"), "node"))
        # Salt skewed anchors: any with over a quarter of a block's edges is split into buckets of that size.
        num_buckets = ceil(F.sum(size("targets")) / (BLOCK_LINKS / 4)).alias("parts")
        skewed_anchors = Saved(
            members.groupBy("anchor").agg(num_buckets).filter("parts > 1")
        )
        block_expr = f"pmod(xxhash64(anchor, pmod(node, parts)), {num_blocks}) AS block"
        # Use more partitions than blocks so that blocks rarely share a task.
        self._tasks = 4 * num_blocks
        self._dimensions = dimensions
        self._members = (
            members.join(skewed_anchors.broadcast_if_small(), "anchor", "left")
            .selectExpr(block_expr, "node", "name", "targets")
            .repartition(self._tasks, "block")
        )

    def sweep(
        self, targets: DataFrame | None, finalize: Callable, schema: str
    ) -> DataFrame:
        """Sum each node's target vectors, then apply ``finalize`` to each block.

        ``targets`` has the columns ``dst, blocks, vector``. If it is None, the initial random vectors are used.
        """
        dimensions = self._dimensions
        if targets is None:
            sum_expr = f"aggregate(targets, 0D, (total, dst) -> total + {_random_sign('dst', 'axis', dimensions)})"
            return (
                self._members.withColumn(
                    "sum",
                    expr(
                        f"transform(sequence(0, {dimensions - 1}), axis -> {sum_expr})"
                    ),
                )
                .groupBy("block")
                .applyInArrow(
                    lambda members: finalize(
                        members, to_matrix(members["sum"], dimensions)
                    ),
                    schema,
                )
            )
        replicated_targets = targets.selectExpr(
            "explode(blocks) AS block", "dst", "vector"
        ).repartition(self._tasks, "block")
        return (
            self._members.groupBy("block")
            .cogroup(replicated_targets.groupBy("block"))
            .applyInArrow(
                lambda members, vectors: finalize(
                    members, sum_target_vectors(members, vectors, dimensions)
                ),
                schema,
            )
        )


def _aggregate_target_vectors(
    links: DataFrame, targets: DataFrame | None, dimensions: int
) -> DataFrame:
    """Sum and normalize the target vectors of each ``node`` in ``links``. Uses random vectors if ``targets`` is None."""
    if targets is None:
        return _sum_and_normalize(
            links.withColumn("vector", _random_vector("dst", dimensions)),
            "node",
            dimensions,
        )
    return _sum_and_normalize(skew_join(links, targets, "dst"), "node", dimensions)


def _sum_and_normalize(
    df: DataFrame, key: str, dimensions: int, **extra_aggs: Column
) -> DataFrame:
    """Group by ``key`` and return the L2-normalized sum of ``vector``, plus any ``extra_aggs``."""
    axes = [f"axis{index}" for index in range(dimensions)]
    sums = (expr(f"sum(vector[{index}]) AS {axis}") for index, axis in enumerate(axes))
    return (
        df.groupBy(key)
        .agg(*sums, *(aggregate.alias(name) for name, aggregate in extra_aggs.items()))
        .selectExpr(
            "*",
            f"sqrt({' + '.join(f'{axis} * {axis}' for axis in axes)} + 1e-30) AS length",
        )
        .selectExpr(
            key,
            *extra_aggs,
            f"array({', '.join(f'float({axis} / length)' for axis in axes)}) AS vector",
        )
    )


def _random_sign(node: str, axis: int | str, dimensions: int) -> str:
    return f"float(sign(xxhash64({node}, {axis})) / sqrt({dimensions}))"


def _random_vector(node: str, dimensions: int) -> Column:
    return expr(
        f"array({', '.join(_random_sign(node, axis, dimensions) for axis in range(dimensions))})"
    )

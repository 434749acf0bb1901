"""Encode long node names as 64-bit ids for iterative algorithms."""

from copy import copy
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, nullif, xxhash64, zeroifnull

from tripleweave.operators.joins import skew_join
from tripleweave.storage.scratch import Saved, materialize


class NumberedGraph:
    """A graph with integer node ids: ``edges`` has ``src, dst`` and ``nodes`` has ``node, name``.

    Each id is a hash of the node name, so edges are encoded without a join and ids are both deterministic
    and randomly ordered, which the algorithms rely on. Ids are checked for uniqueness: among billions of
    names a few will collide, and only those are rehashed with another seed.

    The input edges are read twice, and any extra columns are preserved. Set ``repeatable`` for deterministic
    input, such as a plain scan, to skip checkpointing the edges with their long names first.
    """

    def __init__(self, edges: DataFrame, repeatable: bool = False):
        checkpoint = None if repeatable else Saved(edges)
        edges = checkpoint.rows if checkpoint else edges
        names = edges.select(explode(array("src", "dst")).alias("name")).withColumn(
            "node", col("name")
        )
        name_aggs = F.min("name").alias("name"), nullif(
            F.max("name"), F.min("name")
        ).alias("displaced")
        nodes = seed_overrides = None
        for seed in count(1):
            names_by_id = (
                _hash_names(names, "node", seed_overrides)
                .groupBy("node")
                .agg(*name_aggs)
            )
            nodes = Saved(names_by_id, replaces=nodes, collisions=F.count("displaced"))
            if not nodes.metrics["collisions"]:
                break
            collisions = (
                nodes.rows.select("displaced", lit(seed)).dropna().toDF("name", "seed")
            )
            seed_overrides = materialize(
                (collisions.union(seed_overrides) if seed_overrides else collisions)
                .groupBy("name")
                .max("seed")
            )

        encoded_edges = Saved(
            _hash_names(
                _hash_names(edges, "src", seed_overrides), "dst", seed_overrides
            ),
            replaces=checkpoint,
        )
        self.nodes = nodes.rows.drop("displaced")
        self.node_count = nodes.count
        self.edges = encoded_edges.rows
        self.edge_count = encoded_edges.count

    def part(self, edges: DataFrame, nodes: DataFrame) -> "NumberedGraph":
        """Return the subgraph of ``edges`` and ``nodes``, with the same ids. The inherited counts are upper bounds."""
        subgraph = copy(self)
        subgraph.edges, subgraph.nodes = edges, nodes
        return subgraph

    def with_names(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the node ids in ``columns`` with node names."""
        decoded = df
        for column in columns:
            decoded = skew_join(
                decoded, self.nodes.toDF(column, "_name"), column
            ).withColumn(column, col("_name"))
            decoded = decoded.select(*df.columns)
        return decoded

    def named_groups(self, labels: DataFrame) -> DataFrame:
        """Convert ``node, label`` assignments to ``node, name, group_name, group_size``.

        The group name is the smallest member name. Unlabelled nodes form singleton groups.
        """
        members = self.nodes.join(labels, "node", "left")
        labelled = members.filter("label IS NOT NULL")
        groups = labelled.groupBy("label").agg(
            F.min("name").alias("group_name"), F.count("*").alias("group_size")
        )
        singletons = members.filter("label IS NULL").selectExpr(
            "node", "name", "name AS group_name", "1L AS group_size"
        )
        return singletons.unionByName(
            skew_join(labelled, groups, "label").drop("label")
        )


def _hash_names(
    df: DataFrame, column: str, seed_overrides: DataFrame | None
) -> DataFrame:
    """Replace the names in ``column`` with their hashes, using the seed from ``seed_overrides`` or 0 by default."""
    if seed_overrides is None:
        return df.withColumn(column, _hash(col(column), lit(0)))
    seeded = skew_join(df, seed_overrides.toDF(column, "seed"), column, "left")
    return seeded.withColumn(column, _hash(col(column), zeroifnull("seed"))).select(
        *df.columns
    )


def _hash(name: Column, seed: Column) -> Column:
    return xxhash64(seed, name)

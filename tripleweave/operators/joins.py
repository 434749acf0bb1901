"""Join strategies for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, lit, pmod, xxhash64

from tripleweave.operators.frames import union_all
from tripleweave.storage.scratch import materialize


def key_hash(*keys: str) -> Column:
    """Hash ``keys`` for use as the leading key in sort-based joins and aggregations.

    Spark compares an eight-byte prefix of the first sort key before comparing full rows. All IRIs in a
    graph share a prefix, so without the hash every comparison would have to fetch both rows.
    """
    return expr(f"xxhash64({', '.join(f'`{key}`' for key in keys)}) AS _key_hash")


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on a potentially skewed key so that adaptive query execution (AQE) can split its partitions.

    AQE only handles skew when both inputs come directly from a shuffle and no downstream operator relies
    on the join's partitioning. Grouping by the join key just before or after the join silently puts a hot
    key back into one task. Adding the key's hash to the join keys prevents both cases, since no other
    operator shares that partitioning. A side that Spark measures as small is still broadcast.

    Outer, semi and anti joins only split the left side, so aggregate the right side by key first.
    """
    keys = _join_keys(left, right, on)
    hash_col = key_hash(*keys)
    return (
        left.select("*", hash_col)
        .join(right.select("*", hash_col), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def never_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge hint to prevent a broadcast when both sides of a join scale with log volume.

    Spark estimates size from the source files, but IRIs are many times larger than their keys on disk.
    """
    return df.hint("merge")


def grid_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], cell_rows: int = 256
) -> DataFrame:
    """Perform a salted inner join on keys that may have many rows on both sides.

    Such keys have small inputs but a huge output, which AQE cannot detect. Their rows are salted into
    a grid with about ``cell_rows`` rows per side in each cell, and the cells are distributed across all
    shuffle partitions. Every matching pair is joined in exactly one cell. Both sides are scanned
    twice and must have distinct rows.
    """
    keys = _join_keys(left, right, on)
    tagged_keys = left.select(*keys, lit(True).alias("is_left")).union(
        right.select(*keys, lit(False))
    )
    grid_sizes = materialize(
        tagged_keys.groupBy(*keys)
        .agg(
            expr(f"ceil(count_if(is_left) / {cell_rows}) AS _row_count"),
            expr(f"ceil(count_if(NOT is_left) / {cell_rows}) AS _column_count"),
        )
        .filter("_row_count + _column_count > 2")
    )
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cell_keys = [*keys, "_row", "_column"]

    def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salt = pmod(xxhash64(*df.columns), expr(f"coalesce({salt_col}_count, 1)"))
        replica_index = expr(
            f"explode(sequence(0, nullif(coalesce({replica_col}_count, 1), 0) - 1))"
        )
        return (
            skew_join(df, grid_sizes, keys, "left")
            .select(*df.columns, salt.alias(salt_col), replica_index.alias(replica_col))
            .repartition(num_partitions, *cell_keys)
        )

    return (
        add_salt(left, "_row", "_column")
        .join(add_salt(right, "_column", "_row"), cell_keys)
        .drop("_row", "_column")
    )


def filter_overlapping_pairs(
    pairs: DataFrame, left_items: DataFrame, right_items: DataFrame
) -> DataFrame:
    """Return the distinct ``left, right`` pairs that have at least one ``item`` in common.

    ``left_items`` and ``right_items`` contain each side's distinct items. Each pair is expanded on the
    side with fewer items, so the larger side is only probed with a semi join.
    """
    with_counts = skew_join(
        pairs, left_items.groupBy("left").agg(count("*").alias("left_count")), "left"
    )
    with_counts = skew_join(
        with_counts,
        right_items.groupBy("right").agg(count("*").alias("right_count")),
        "right",
    )
    left_expanded = skew_join(
        with_counts.filter("left_count <= right_count"), left_items, "left"
    )
    right_expanded = skew_join(
        with_counts.filter("left_count > right_count"), right_items, "right"
    )
    matches = [
        skew_join(left_expanded, right_items, ["right", "item"], "left_semi"),
        skew_join(right_expanded, left_items, ["left", "item"], "left_semi"),
    ]
    return union_all(matches).select("left", "right").distinct()


def _join_keys(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> list[str]:
    """Return the join keys, rejecting type mismatches because equal values of different types hash differently."""
    keys = [on] if isinstance(on, str) else list(on)
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"cannot join on {key}: {left_types[key]} on one side, {right_types[key]} on the other"
            )
    return keys

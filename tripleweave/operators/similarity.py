"""Exact set similarity joins that avoid all-pairs comparison."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    call_function,
    col,
    collect_set,
    expr,
    least,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
)

from tripleweave.operators.joins import grid_join, key_hash, skew_join
from tripleweave.storage.scratch import Saved, materialize

# Groups with more items than this are treated as large.
_LARGE_GROUP_SIZE = 32

# Number of 64-bit words in a set's bitmap signature.
_SIGNATURE_WORDS = 2


def find_cooccurring_pairs(members: DataFrame) -> DataFrame:
    """Find item pairs that co-occur in at least two groups, given distinct ``group, item`` rows.

    Returns ``a, b`` with ``a < b``, the number of ``shared`` groups, and their ``jaccard`` similarity.

    Self-joining a large group is quadratic, and most pairs would be discarded. If two items share two groups,
    at least one is not the largest group of either item. Each item is therefore excluded from its largest large
    group during candidate generation, and that group is counted afterwards with a lookup. A large group containing
    every item generates no candidates, and other large groups only pair items that also occur in a larger one.
    """
    members = materialize(members)
    large_groups = materialize(
        members.groupBy("group").count().filter(col("count") > _LARGE_GROUP_SIZE)
    )
    large_members = materialize(skew_join(members, large_groups, "group"))
    item_stats = materialize(
        members.groupBy("item")
        .agg(F.count("*").alias("groups"))
        .join(
            large_members.groupBy("item").agg(
                F.max(struct("count", "group")).alias("widest")
            ),
            "item",
            "left",
        )
        .filter("groups > 1")
    )

    excluded = large_members.groupBy("item").agg(
        max_by("group", struct("count", "group")).alias("group")
    )
    eligible = skew_join(members, excluded, ["group", "item"], "left_anti")
    pairs = grid_join(
        eligible.selectExpr("group", "item AS a"),
        eligible.selectExpr("group", "item AS b"),
        "group",
    )
    pairs = pairs.filter("a < b").groupBy("a", "b").agg(F.count("*").alias("shared"))
    for side in ("a", "b"):
        pairs = skew_join(
            pairs, item_stats.toDF(side, f"{side}_groups", f"{side}_widest"), side
        )

    # Only the smaller of the two excluded groups can be a shared group that has not been counted yet.
    lookup_key_expr = """
        CASE WHEN a_widest < b_widest THEN struct(a_widest.group, b AS item)
             WHEN a_widest >= b_widest THEN struct(b_widest.group, a AS item) END"""
    pairs = pairs.withColumn("uncounted", expr(lookup_key_expr)).select(
        "*", "uncounted.*"
    )
    return (
        skew_join(pairs, large_members, ["group", "item"], "left")
        .withColumn("shared", expr("shared + int(count IS NOT NULL)"))
        .filter("shared > 1")
        .selectExpr(
            "a", "b", "shared", "shared / (a_groups + b_groups - shared) AS jaccard"
        )
    )


def find_similar_sets(members: DataFrame, threshold: float) -> DataFrame:
    """Find all pairs of sets with a Jaccard similarity of at least ``threshold``, given ``name, item`` rows.

    Returns the names ``a, b`` with ``a < b``, the number of ``shared`` items, and ``jaccard``.

    Identical sets are deduplicated first. With items sorted by ascending frequency, two similar sets must share a
    prefix item early enough for the remaining items to reach the required overlap (prefix, length and position
    filters; Xiao et al. 2008). Very frequent items therefore only generate candidates among sets with few other
    items. False positives that share such an item are pruned within the join using bitmap signatures, whose Hamming
    distance is a lower bound on the symmetric difference (Sandes et al. 2020). Candidates are then verified exactly.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and not above 1")
    min_sim = Fraction(threshold).limit_denominator(10_000)

    frequencies = Saved(members.groupBy("item").agg(F.count("*").alias("frequency")))
    named_sets = materialize(
        skew_join(members, frequencies.broadcast_if_small(), "item")
        .groupBy(key_hash("name"), "name")
        .agg(
            sort_array(collect_set(struct("frequency", "item")))["item"].alias("items")
        )
        .selectExpr("name", "items", "unhex(sha2(to_json(items), 256)) AS content")
    )
    sets = named_sets.dropDuplicates(["content"]).selectExpr(
        "content", "items", "bigint(size(items)) AS size"
    )
    sets = materialize(sets.withColumn("signature", _signature("items")))

    # Minimum overlap with a set of equal or greater size (index prefix) and with a set of any size (probe prefix).
    size = col("size")
    index_overlap = _ceil_times(size, 2 * min_sim / (1 + min_sim))
    probe_overlap = _ceil_times(size, min_sim)

    def explode_prefixes(overlap: Column, side: str) -> DataFrame:
        """Return one row per prefix item, with the number of items from that position to the end of the set."""
        prefix_items = sets.select(
            "*", posexplode(F.slice("items", 1, (size - overlap + 1).cast("int")))
        )
        return prefix_items.selectExpr(
            "xxhash64(col)", "content", "size", "size - pos", "signature"
        ).toDF("item", side, f"{side}_size", f"{side}_rest", f"{side}_signature")

    total_size = col("x_size") + col("y_size")
    min_overlap = _ceil_times(total_size, min_sim / (1 + min_sim))
    hamming = expr(
        " + ".join(
            f"bit_count(x_signature[{n}] ^ y_signature[{n}])"
            for n in range(_SIGNATURE_WORDS)
        )
    )
    candidates = (
        grid_join(
            explode_prefixes(index_overlap, "x"),
            explode_prefixes(probe_overlap, "y"),
            "item",
        )
        .filter("x_size < y_size OR (x_size = y_size AND x < y)")
        .filter(
            (least("x_rest", "y_rest") >= min_overlap)
            & (hamming <= total_size - 2 * min_overlap)
        )
        .select("x", "y")
        .distinct()
    )
    for side in ("x", "y"):
        candidates = skew_join(
            candidates,
            sets.drop("signature").toDF(side, f"{side}_items", f"{side}_size"),
            side,
        )
    similar_pairs = (
        candidates.withColumn(
            "shared", F.size(array_intersect("x_items", "y_items")).cast("long")
        )
        .selectExpr("x", "y", "shared", "x_size + y_size - shared AS either")
        .filter(col("shared") >= _ceil_times(col("either"), min_sim))
        .union(sets.select("content", "content", "size", "size"))
    )

    name_lookup = named_sets.select("content", "name")
    pairs_with_x_name = materialize(
        skew_join(similar_pairs, name_lookup.toDF("x", "x_name"), "x")
    )
    return (
        grid_join(pairs_with_x_name, name_lookup.toDF("y", "y_name"), "y")
        .filter("x != y OR x_name < y_name")
        .selectExpr(
            "least(x_name, y_name) AS a",
            "greatest(x_name, y_name) AS b",
            "shared",
            "shared / either AS jaccard",
        )
    )


def _signature(items_col: str) -> Column:
    """Build a bitmap signature of 64-bit words by XORing in one hash-selected bit per item."""
    bit_positions = f"transform({items_col}, item -> int(pmod(xxhash64(item), {64 * _SIGNATURE_WORDS})))"
    xor_fns = (
        f"(word, bit) -> word ^ shiftleft(bigint(bit DIV 64 = {n}), bit % 64)"
        for n in range(_SIGNATURE_WORDS)
    )
    return array(
        *(expr(f"aggregate({bit_positions}, 0L, {xor_fn})") for xor_fn in xor_fns)
    )


def _ceil_times(count: Column, ratio: Fraction) -> Column:
    """Compute ``ceil(count * ratio)`` with integer arithmetic, so pairs exactly at the threshold are kept."""
    return call_function(
        "div", count * ratio.numerator + (ratio.denominator - 1), lit(ratio.denominator)
    )

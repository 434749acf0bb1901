"""Near-duplicate detection for embeddings using sorted random-projection LSH (Charikar, STOC 2002).

Each pass hashes every vector to the signs of its random projections, sorts by that signature, and compares each
vector with the next ``window`` vectors. Vectors that share a signature prefix form a bucket. If a bucket exceeds the
window, as with a large near-duplicate cluster, the window expands to cover it so that no neighbour in it is missed.

Candidate pairs are never materialized as rows. They are compared in tiles of bounded size, each pair in the first
pass that makes it a candidate. A tile emits one row per linked vector: its number of new links and one link that
preserves connectivity. Vectors in the same cluster core are known to be linked, so they are counted rather than
compared. They are sorted contiguously within their bucket so that the tiles between them can be skipped.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    sequence,
    shiftright,
    sort_array,
    when,
)

from tripleweave.llm.common.columns import digest
from tripleweave.llm.common.components import component_roots, replace_with_roots
from tripleweave.llm.common.offsets import with_global_position
from tripleweave.llm.common.tasks import add_package_to_worker_path, local_roots
from tripleweave.llm.embedding_cores import NO_CORE, Cores
from tripleweave.operators.joins import skew_join
from tripleweave.storage.scratch import Saved, materialize

KEY_BITS = 48

_IS_VALID_VECTOR = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(vector, x -> x != 0)"


def dedup_embeddings(
    df: DataFrame,
    min_cosine: float = 0.95,
    *,
    recall: float = 0.999,
    window: int = 128,
    tile_rows: int = 512,
    sample_rows: int = 2048,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Link vectors with a double-precision cosine similarity of at least ``min_cosine`` into connected components.

    Returns one row per input row: the id, ``n_links`` (the number of other rows linked directly), ``component_id``
    (the smallest id in its component) and ``kept`` (whether that is the row's own id). There are no false positives.
    A pair exactly at the threshold is found with probability ``recall``, and more similar pairs with higher
    probability. The number of passes is derived from ``recall`` and the number of vectors.

    Identical vectors are deduplicated before comparison, and a dense cluster of distinct vectors takes linear time.
    Its centroid is estimated from ``sample_rows`` vectors; the sample only saves comparisons, and every vector goes
    through every pass. Clusters too sparse for a core, or too small to appear in the sample, are compared in tiles
    of ``tile_rows`` by ``tile_rows``.

    Vectors that are null, empty or all zero, or contain a null or non-finite element, are never linked, nor are
    pairs with different dimensions. Duplicate rows link to each other and get identical results. ``component_id`` is
    null only if every id in the component is null. Other columns are ignored, and empty input produces empty output.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine must lie in (0, 1] and recall in (0, 1)")
    add_package_to_worker_path(df.sparkSession)
    vectors_df = df.select(
        col(id_column).alias("id"), col(vector_column).alias("vector")
    )
    is_valid = expr(_IS_VALID_VECTOR).eqNullSafe(True)
    deduplicated = Saved(
        vectors_df.filter(is_valid)
        .groupBy("vector")
        .agg(count("*").alias("copies"), F.min("id").alias("first_id"))
        .withColumns(
            {"node": monotonically_increasing_id(), "digest": digest(col("vector"))}
        )
    )

    prefix_bits, passes = plan_passes(deduplicated.count, min_cosine, recall, window)
    sample = (
        deduplicated.rows.orderBy("digest")
        .limit(sample_rows)
        .select("vector")
        .toArrow()
        .combine_chunks()
    )
    cores = Cores.around_crowds(
        (
            matrix
            for batch in sample.to_batches()
            for _, matrix in _group_by_dimension(batch)
        ),
        min_cosine,
    )
    keys_df = materialize(
        deduplicated.rows.select(
            "node", "copies", col("digest.low").alias("tie"), "vector"
        ).mapInArrow(
            partial(_compute_sort_keys, passes=passes, seed=seed, cores=cores),
            "node long, copies long, tie long, sweep int, dimensions int, core int, key long",
        )
    )
    windows_df = _neighbour_windows(keys_df.drop("copies"), prefix_bits, window)
    links_df = materialize(
        _in_tiles(
            deduplicated.rows.select("node", "copies", "vector").join(
                windows_df, "node"
            ),
            tile_rows,
        )
        .groupBy("sweep", "dimensions", "row_block", "column_block")
        .applyInArrow(
            lambda tile: _compare_tile(tile, min_cosine),
            "node long, partner long, links long",
        )
        .union(_links_within_cores(keys_df))
    )

    roots = component_roots(links_df.select("node", "partner"))
    nodes_df = replace_with_roots(
        deduplicated.rows.drop("vector").withColumn("root", col("node")), "root", roots
    )
    nodes_df = skew_join(
        nodes_df,
        nodes_df.groupBy("root").agg(F.min("first_id").alias("component_id")),
        "root",
    )
    nodes_df = nodes_df.join(
        links_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    valid_df = skew_join(
        vectors_df.filter(is_valid).select("id", digest(col("vector")).alias("digest")),
        nodes_df,
        "digest",
    )
    return (
        valid_df.selectExpr(
            "id", "copies - 1 + coalesce(links, 0) AS n_links", "component_id"
        )
        .union(vectors_df.filter(~is_valid).selectExpr("id", "0L", "id"))
        .select(
            col("id").alias(id_column),
            "n_links",
            "component_id",
            expr("id <=> component_id AS kept"),
        )
    )


def plan_passes(
    vector_count: int, min_cosine: float, recall: float, window: int
) -> tuple[int, int]:
    """Return the prefix length for buckets of about ``window`` unrelated vectors, and the pass count for ``recall``."""
    prefix_bits = math.ceil(math.log2(max(vector_count / window, 1)))
    collision_prob = (1 - math.acos(min_cosine) / math.pi) ** prefix_bits
    return prefix_bits, (
        1
        if collision_prob == 1
        else math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
    )


def _neighbour_windows(keys: DataFrame, prefix_bits: int, window: int) -> DataFrame:
    """Compute ``windows`` per ``node``: its ``position`` and ``first`` and ``last`` candidate positions in each pass.

    In an oversized bucket, ``core_first`` and ``core_last`` bound the positions that share the node's ``core``.
    """
    bucket_key = ["sweep", "dimensions", "prefix"]
    prefixed_df = keys.withColumn("prefix", shiftright("key", KEY_BITS - prefix_bits))
    indexed_df = with_global_position(prefixed_df, *bucket_key, "core", "key", "tie")
    by_bucket = Window.partitionBy(*bucket_key)
    oversized_buckets_df = (
        indexed_df.groupBy(*bucket_key, "core")
        .agg(
            F.min("position").alias("core_first"), F.max("position").alias("core_last")
        )
        .withColumns(
            {
                "run_first": F.min("core_first").over(by_bucket),
                "run_last": F.max("core_last").over(by_bucket),
            }
        )
        .filter(f"run_last - run_first > {window}")
    )
    window_bounds = expr(
        f"struct(sweep, position, least(greatest(position - {window}, 0), run_first) AS first,"
        f" greatest(position + {window}, run_last) AS last, core_first, core_last)"
    )
    return (
        skew_join(indexed_df, oversized_buckets_df, [*bucket_key, "core"], "left")
        .groupBy("node", "core")
        .agg(sort_array(collect_list(window_bounds)).alias("windows"))
    )


def _in_tiles(nodes: DataFrame, tile_rows: int) -> DataFrame:
    """Replicate each vector to the tiles that pair its block of positions with a block overlapping its window.

    A tile is skipped if both of its blocks lie entirely within the same core.
    """

    def get_block_index(position: str) -> Column:
        return expr(f"({position}) DIV {tile_rows}")

    def block_range(start: Column, stop: Column) -> Column:
        return when(start < stop, sequence(start, stop - 1)).otherwise(array())

    block = get_block_index("position")
    start = get_block_index("first")
    stop = get_block_index("last") + 1
    core_start = get_block_index(f"core_first + {tile_rows - 1}")
    core_stop = get_block_index("core_last + 1")
    is_core_block = (
        (col("core") != NO_CORE) & (core_start <= block) & (block < core_stop)
    )
    non_core_blocks = concat(
        block_range(start, core_start), block_range(core_stop, stop)
    )
    candidate_blocks = when(is_core_block, non_core_blocks).otherwise(
        block_range(start, stop)
    )
    return (
        nodes.selectExpr("*", "inline(windows)", "size(vector) AS dimensions")
        .select(
            "*", block.alias("block"), explode(candidate_blocks).alias("other_block")
        )
        .selectExpr(
            "sweep",
            "dimensions",
            "least(block, other_block) AS row_block",
            "greatest(block, other_block) AS column_block",
            "block",
            "node",
            "copies",
            "core",
            "vector",
            "slice(windows.position, 1, sweep + 1) AS positions",
            "slice(windows.last, 1, sweep + 1) AS lasts",
        )
    )


def _links_within_cores(keys: DataFrame) -> DataFrame:
    """Return each core ``node`` with its core's smallest node as ``partner`` and its intra-core ``links`` count."""
    core_key = ["dimensions", "core"]
    members_df = keys.filter(f"sweep = 0 AND core != {NO_CORE}")
    totals_df = members_df.groupBy(*core_key).agg(
        F.min("node").alias("partner"), F.sum("copies").alias("total")
    )
    return skew_join(members_df, totals_df, core_key).selectExpr(
        "node", "partner", "total - copies AS links"
    )


def _compute_sort_keys(
    batches: Iterator[pa.RecordBatch], passes: int, seed: int, cores: Cores
) -> Iterator[pa.RecordBatch]:
    bit_values = 1 << np.arange(KEY_BITS, dtype=np.int64)
    for batch in batches:
        for group, matrix in _group_by_dimension(batch):
            dimensions = matrix.shape[1]
            core_ids = cores.of(matrix)
            for pass_index in range(passes):
                hyperplanes = np.random.default_rng([seed, pass_index]).standard_normal(
                    (dimensions, KEY_BITS)
                )
                yield pa.record_batch(
                    {
                        "node": group["node"],
                        "copies": group["copies"],
                        "tie": group["tie"],
                        "sweep": np.full(len(group), pass_index, np.int32),
                        "dimensions": np.full(len(group), dimensions, np.int32),
                        "core": core_ids,
                        "key": (matrix @ hyperplanes > 0) @ bit_values,
                    }
                )


def _compare_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    (batch,) = tile.combine_chunks().to_batches()
    nodes, copies, cores, blocks = (
        batch[name].to_numpy() for name in ("node", "copies", "core", "block")
    )
    rows, columns = (
        np.flatnonzero(blocks == batch[side][0].as_py())
        for side in ("row_block", "column_block")
    )
    matrix = _rescale_rows(_to_matrix(batch["vector"]))
    norms = np.linalg.norm(matrix, axis=1)
    similarities = (
        matrix[rows] @ matrix[columns].T / np.outer(norms[rows], norms[columns])
    )
    is_same_core = np.equal.outer(cores[rows], cores[columns]) & (
        cores[columns] != NO_CORE
    )
    row_matches, column_matches = np.nonzero(
        (similarities >= min_cosine) & ~is_same_core
    )
    left = rows[row_matches]
    right = columns[column_matches]

    *earlier_passes, (position, window_end) = zip(
        _to_matrix(batch["positions"]).T, _to_matrix(batch["lasts"]).T
    )
    in_window = (position[left] < position[right]) & (
        position[right] <= window_end[left]
    )
    left, right = left[in_window], right[in_window]
    for position, window_end in earlier_passes:
        is_new_pair = (position[right] > window_end[left]) | (
            position[left] > window_end[right]
        )
        left = left[is_new_pair]
        right = right[is_new_pair]

    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    roots = nodes[local_roots(left, right, len(nodes))]
    return pa.table({"node": nodes, "partner": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _group_by_dimension(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Group rows by vector dimension, yielding each group with the matrix of its rescaled vectors."""
    lengths = pc.list_value_length(batch["vector"])
    for length in lengths.unique():
        group = batch.filter(pc.equal(lengths, length))
        yield group, _rescale_rows(_to_matrix(group["vector"]))


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to near unit magnitude, preserving cosines and avoiding overflow in norms."""
    matrix = matrix.astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])

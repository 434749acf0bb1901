"""Vector aggregation over one adjacency block. Each row of ``members`` is a node and its ``targets`` list."""

import numpy as np
import pyarrow as pa


def to_matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(-1, dimensions)


def sum_target_vectors(
    members: pa.Table, targets: pa.Table, dimensions: int
) -> np.ndarray:
    """Sum each member's target vectors. ``targets`` has one ``dst, vector`` row per distinct target in the block."""
    src_indices, dst_indices, _ = _index_links(members)
    sort_order = np.argsort(targets["dst"].to_numpy())
    return _scatter_add(
        to_matrix(targets["vector"], dimensions),
        sort_order[dst_indices],
        src_indices,
        len(members),
    )


def scatter(members: pa.Table, sums: np.ndarray) -> pa.Table:
    """L2-normalize the members' ``sums`` and aggregate them by target into ``block, dst, vector`` rows.

    If a total loses precision as float32, a second row holds the residual, so block assignment does not affect rounding.
    """
    src_indices, dst_indices, dst_ids = _index_links(members)
    totals = _scatter_add(_l2_normalize(sums), src_indices, dst_indices, len(dst_ids))
    rounded = totals.astype(np.float32)
    totals -= rounded
    has_residual = totals.any(axis=1)
    dst_ids = np.concatenate([dst_ids, dst_ids[has_residual]])
    vectors = np.concatenate([rounded, totals[has_residual]], dtype=np.float32)
    return pa.table(
        {
            "block": pa.repeat(members["block"][0], len(dst_ids)),
            "dst": dst_ids,
            "vector": _to_list_array(vectors),
        }
    )


def named(members: pa.Table, sums: np.ndarray) -> pa.Table:
    """Return ``node, name, vector`` for members with a non-null name. Members without targets get a null vector."""
    has_no_targets = pa.array(
        members["targets"].combine_chunks().value_lengths().to_numpy() == 0
    )
    vectors = pa.table(
        {
            "node": members["node"],
            "name": members["name"],
            "vector": _to_list_array(_l2_normalize(sums), has_no_targets),
        }
    )
    return vectors.filter(members["name"].is_valid())


def _index_links(members: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each edge's member index and target index, plus the distinct target ids in ascending order."""
    targets = members["targets"].combine_chunks()
    dst_ids, dst_indices = np.unique(targets.flatten().to_numpy(), return_inverse=True)
    return (
        np.repeat(np.arange(len(targets)), targets.value_lengths().to_numpy()),
        dst_indices,
        dst_ids,
    )


def _scatter_add(
    vectors: np.ndarray,
    input_indices: np.ndarray,
    output_indices: np.ndarray,
    count: int,
) -> np.ndarray:
    sums = np.empty((vectors.shape[1], count))
    for axis, values in enumerate(np.ascontiguousarray(vectors.T)):
        sums[axis] = np.bincount(output_indices, values[input_indices], count)
    return sums.T


def _l2_normalize(sums: np.ndarray) -> np.ndarray:
    return (
        sums / np.sqrt(sum(values * values for values in sums.T) + 1e-30)[:, None]
    ).astype(np.float32)


def _to_list_array(vectors: np.ndarray, null_mask: pa.Array | None = None) -> pa.Array:
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * vectors.shape[1]
    return pa.ListArray.from_arrays(offsets, vectors.ravel(), mask=null_mask)

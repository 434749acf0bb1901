import math

import numpy as np
import pytest

from tests.llm.support import reference_components, with_clashing_columns
from tests.support import assert_same_rows
from tripleweave.llm import embedding_dedup
from tripleweave.llm.embedding_cores import NO_CORE, Cores
from tripleweave.llm.embedding_dedup import dedup_embeddings, plan_passes
from tripleweave.operators.frames import constant_table


def embeddings(spark, rows, element_type="float"):
    return with_clashing_columns(
        constant_table(spark, rows, f"vec_id long, embedding array<{element_type}>")
    )


def random_vector_at_cosine(rng, vector, cosine):
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(unit))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


@pytest.mark.parametrize("sample_rows", [0, 2048])
def test_neighbor_counts_and_clusters_match_brute_force(spark, sample_rows):
    rng = np.random.default_rng(0)
    vectors = list(rng.standard_normal((300, 32)))
    vectors += [
        random_vector_at_cosine(rng, vectors[i], 0.9501 if i % 2 else 0.9499)
        for i in range(60)
    ]
    vectors += [random_vector_at_cosine(rng, vectors[100], 0.975) for _ in range(200)]
    vectors += [
        random_vector_at_cosine(rng, vectors[100], rng.uniform(0.985, 1))
        for _ in range(400)
    ]
    vectors += [vectors[100]] * 50 + [3 * vectors[101]]
    for _ in range(12):
        vectors.append(random_vector_at_cosine(rng, vectors[-1], 0.96))
    matrix = np.array(vectors, np.float32).astype(float)

    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    components = reference_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (node, adjacency[node].sum() - 1, min(group), node == min(group))
        for node, group in components.items()
    ]
    # The 650-vector cluster (a dense core with a sparse periphery) spans many windows and several tiles.
    df = embeddings(spark, enumerate(matrix.tolist()))
    assert_same_rows(
        dedup_embeddings(
            df, recall=0.99999, window=8, tile_rows=64, sample_rows=sample_rows
        ),
        expected,
    )


def test_dense_cluster_requires_linear_work(spark, monkeypatch):
    original_in_tiles = embedding_dedup._in_tiles
    tiled_row_counts = []

    def spy_in_tiles(*args):
        tiled_df = original_in_tiles(*args)
        tiled_row_counts.append(tiled_df.count())
        return tiled_df

    monkeypatch.setattr(embedding_dedup, "_in_tiles", spy_in_tiles)
    rng, cluster_size = np.random.default_rng(0), 4000
    cluster = [
        random_vector_at_cosine(rng, np.ones(16), 0.995).tolist()
        for _ in range(cluster_size)
    ]
    result_df = dedup_embeddings(
        embeddings(spark, enumerate(cluster)), window=16, tile_rows=64, sample_rows=100
    )
    assert_same_rows(
        result_df,
        [(node, cluster_size - 1, 0, node == 0) for node in range(cluster_size)],
    )
    _, passes = plan_passes(cluster_size, 0.95, 0.999, 16)
    assert sum(tiled_row_counts) < 6 * cluster_size * passes


def test_core_radius_is_half_the_threshold_angle():
    cores = Cores.around_crowds(
        [np.array([[0.0, 1.0]] * 3 + [[2.0, 0.0]] * 4)], math.cos(0.4)
    )
    angles = np.array([0, 0.1999, -0.1999, 0.2, math.pi / 2])
    assert cores.of(np.column_stack([np.cos(angles), np.sin(angles)])).tolist() == [
        0,
        0,
        0,
        NO_CORE,
        NO_CORE,
    ]
    assert cores.of(np.ones((1, 3))).tolist() == [NO_CORE]


def test_handles_edge_case_vectors_and_ids(spark):
    degenerate_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(degenerate_vectors),
        (10, [1e300, 1e300]),
        (11, [1e-300, 1e-300]),
        (12, [1.0, 1.0, 0.0]),
    ]
    rows += [(20, [-1.0, 0.0]), (20, [-1.0, 0.0]), (None, [-1.0, -0.0]), (None, None)]
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(8), 12, None)] + [
        (10, 1, 10, True),
        (11, 1, 10, False),
    ]
    expected += [(20, 2, 20, True), (20, 2, 20, True), (None, 2, 20, False)]
    assert_same_rows(dedup_embeddings(embeddings(spark, rows, "double")), expected)


def test_handles_empty_input(spark):
    assert dedup_embeddings(embeddings(spark, [])).collect() == []


@pytest.mark.parametrize("count", [0, 100, 10**5, 10**10])
def test_plan_passes_meets_target_recall_at_any_scale(count):
    bits, passes = plan_passes(count, 0.95, 0.999, 128)
    assert count / 2**bits <= 128 and passes < 150
    assert (1 - (1 - math.acos(0.95) / math.pi) ** bits) ** passes <= 0.001

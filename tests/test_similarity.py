import random
from fractions import Fraction
from itertools import combinations

import pytest

from tests.support import assert_same_rows, capture_return_values
from tripleweave.operators import similarity
from tripleweave.operators.frames import constant_table
from tripleweave.operators.similarity import find_cooccurring_pairs, find_similar_sets


def overlaps(sets):
    for a, b in combinations(sorted(sets), 2):
        if intersection_size := len(sets[a] & sets[b]):
            yield a, b, intersection_size, len(sets[a] | sets[b])


@pytest.fixture
def pairs_formed(monkeypatch):
    """Record the number of candidate pairs produced by each ``grid_join`` call."""
    pair_counts = []
    original_grid_join = similarity.grid_join

    def spy_grid_join(*args):
        joined_df = original_grid_join(*args)
        pair_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(similarity, "grid_join", spy_grid_join)
    return pair_counts


@pytest.mark.parametrize("seed", [1, 2])
def test_cooccurring_pairs_with_small_and_large_groups(spark, seed):
    rng = random.Random(seed)
    group_sizes = [120, 70, 70, 40, 33, 32] + [rng.randrange(1, 9) for _ in range(150)]
    members = [
        (f"g{group}", item)
        for group, size in enumerate(group_sizes)
        for item in rng.sample(range(200), size)
    ]
    groups_by_item = {
        item: {group for group, other in members if other == item}
        for _, item in members
    }
    assert_same_rows(
        find_cooccurring_pairs(
            constant_table(spark, members, "group string, item int")
        ),
        [
            (a, b, overlap, overlap / union_size)
            for a, b, overlap, union_size in overlaps(groups_by_item)
            if overlap > 1
        ],
    )


def test_group_containing_all_items_is_counted_without_generating_pairs(
    spark, pairs_formed
):
    members_df = spark.range(50_000).selectExpr(
        "explode(array(-1, id DIV 2)) AS group", "id AS item"
    )
    assert_same_rows(
        find_cooccurring_pairs(members_df),
        [(item, item + 1, 2, 1.0) for item in range(0, 50_000, 2)],
    )
    assert pairs_formed == [100_000]


@pytest.mark.parametrize("threshold", ["0.05", "0.3", "0.8", "1"])
def test_similar_sets_match_brute_force_jaccard(spark, threshold):
    rng, sets = random.Random(3), {}
    for size in [1, 1, 2, 3, 4, 5, 8, 10, 20, 40, 45, 50, 51, 55, 62, 150]:
        base_items = rng.sample(range(4 * size), size)
        for _ in range(8):
            num_dropped, num_added = (rng.randrange(size // 5 + 2) for _ in range(2))
            sets[f"s{len(sets)}"] = {
                *base_items[num_dropped:],
                *rng.sample(range(300), num_added),
            }
    members = [(name, str(item)) for name, items in sets.items() for item in items]
    assert_same_rows(
        find_similar_sets(
            constant_table(spark, members + members[::7], "name string, item string"),
            float(threshold),
        ),
        [
            (a, b, n, n / union_size)
            for a, b, n, union_size in overlaps(sets)
            if Fraction(n, union_size) >= Fraction(threshold)
        ],
    )


def test_matches_large_sets_at_exact_threshold_when_rarest_items_differ(spark):
    shared_items = [f"shared{i}" for i in range(80)]
    members = [
        (name, item)
        for name in "ab"
        for item in shared_items + [f"{name}{i}" for i in range(10)]
    ]
    assert_same_rows(
        find_similar_sets(
            constant_table(spark, members, "name string, item string"), 0.8
        ),
        [("a", "b", 80, 0.8)],
    )


@pytest.mark.parametrize(("size", "own"), [(12, 2), (51, 10), (300, 40)])
def test_items_common_to_all_sets_generate_no_candidate_pairs(
    spark, pairs_formed, size, own
):
    positions_df = spark.range(2_000).selectExpr(
        "string(id) AS name", f"explode(sequence(1, {size})) AS place"
    )
    members_df = positions_df.selectExpr(
        "name", f"concat(place, ' of ', if(place <= {own}, name, 'all')) AS item"
    )
    assert find_similar_sets(members_df, 0.8).isEmpty()
    assert pairs_formed[0] <= own * 2_000


def test_prunes_low_overlap_candidates_with_small_vocabulary(spark, monkeypatch):
    rng = random.Random(0)
    sets = [rng.sample(range(100), 10) for _ in range(600)]
    rows = [
        (name, item)
        for name, items in enumerate([*sets, sets[0][:9]])
        for item in items
    ]
    join_results = capture_return_values(monkeypatch, similarity, "skew_join")
    assert_same_rows(
        find_similar_sets(constant_table(spark, rows, "name int, item int"), 0.8),
        [(0, 600, 9, 0.9)],
    )
    assert (
        max(
            pairs_df.count()
            for pairs_df in join_results
            if "y_items" in pairs_df.columns
        )
        < 10
    )

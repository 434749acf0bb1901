import random
from itertools import combinations

import pytest
import xxhash

from tests.llm.support import (
    ascii_lower,
    documents,
    reference_components,
    random_text,
    split_words,
    replace_word,
)
from tests.support import assert_same_rows, configured, physical_plan
from tripleweave.llm.simhash_dedup import (
    drop_near_duplicates,
    hamming_ball,
    find_hamming_links,
    simhash_groups,
)
from tripleweave.operators.frames import constant_table
from tripleweave.storage import scratch


def reference_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_hamming_components(fingerprints, max_distance):
    distinct = set(fingerprints)
    return reference_components(
        distinct,
        (
            pair
            for pair in combinations(distinct, 2)
            if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
        ),
    )


def test_clusters_match_brute_force(spark, mixed):
    rows = mixed + [
        (5000 + i, replace_word(random_text(7, 400), i, "changed"), None)
        for i in range(0, 400, 4)
    ]
    fingerprints = [reference_simhash(text) for _, text, _ in rows]
    components = reference_hamming_components(fingerprints, 3)
    assert max(map(len, components.values())) > 20

    def get_min_id(group):
        return min(
            (
                row[0]
                for row, value in zip(rows, fingerprints)
                if value in group and row[0] is not None
            ),
            default=None,
        )

    expected = [
        (row[0], to_signed_int64(value), get_min_id(components[value]))
        for row, value in zip(rows, fingerprints)
    ]
    assert_same_rows(
        simhash_groups(documents(spark, rows)).select(
            "doc_id", "fingerprint", "component_id"
        ),
        expected,
    )


def test_hamming_index_finds_all_matches_regardless_of_differing_bit_positions(spark):
    rng = random.Random(0)
    fingerprints = []
    for _ in range(300):
        base = rng.getrandbits(64)
        fingerprints += [
            to_signed_int64(base),
            to_signed_int64(
                base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            ),
        ]
    fingerprints_df = constant_table(spark, zip(fingerprints), "fingerprint long")
    for max_distance in (3, 5):
        assert reference_components(
            fingerprints, find_hamming_links(fingerprints_df, max_distance).collect()
        ) == reference_hamming_components(fingerprints, max_distance)


def test_skewed_bucket_produces_bounded_edge_count(spark):
    fingerprints = hamming_ball(11, 11)
    edges = find_hamming_links(
        constant_table(spark, zip(fingerprints), "fingerprint long"), 3
    ).collect()
    assert len(reference_components(fingerprints, edges)[0]) == len(fingerprints)
    assert (
        len(edges)
        < 20 * len(fingerprints)
        < len(fingerprints) * len(hamming_ball(11, 3)) / 10
    )


@pytest.mark.parametrize("broadcast_bytes", [0, scratch.BROADCAST_BYTES])
def test_keeps_one_row_per_cluster_and_preserves_columns(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", broadcast_bytes)
    text = random_text(1, 50)
    other = random_text(2, 50)
    docs = documents(
        spark,
        [
            (2, text),
            (2, text),
            (3, text.upper()),
            (None, text),
            (4, None),
            (5, " "),
            (None, other),
        ],
    )
    assert_same_rows(
        drop_near_duplicates(docs),
        documents(spark, [(2, text), (4, None), (None, other)]),
    )
    assert drop_near_duplicates(docs.limit(0)).collect() == []


def test_tie_break_on_equal_id_and_text_is_independent_of_input_order(spark):
    rows = [(1, random_text(1, 50), source) for source in ("a", "b", None)]
    forward, backward = (
        drop_near_duplicates(documents(spark, ordering)).collect()
        for ordering in (rows, rows[::-1])
    )
    assert forward == backward and len(forward) == 1


def test_drops_small_duplicate_set_without_shuffling_documents(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = drop_near_duplicates(
            documents(spark, [(i, random_text(i % 5, 50)) for i in range(8)])
        )
        assert "Exchange hashpartitioning" not in physical_plan(deduplicated_df)
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 1, 2, 3, 4]

import random
import tracemalloc
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc
from tokenizers import Tokenizer, normalizers

from tests.llm.support import reference_components, random_text
from tests.support import assert_same_rows, configured, physical_plan
from tripleweave.llm.common import offsets, tokenizer
from tripleweave.llm.common.columns import prefix_scan
from tripleweave.llm.common.components import component_roots
from tripleweave.llm.common.offsets import with_global_position
from tripleweave.llm.common.tasks import local_roots
from tripleweave.llm.common.tokenizer import Encoder
from tripleweave.operators.frames import constant_table
from tripleweave.storage import scratch

FRAGMENTS = [
    *" \n\t\r.,'\xa0\x85᠎ 　́aZ9éßİΣ漢😀",
    "  ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]


def test_prefix_scan_computes_running_totals_for_varying_lengths(spark):
    arrays = [list(range(1, length + 1)) for length in range(70)]
    df = constant_table(spark, [(values,) for values in arrays], "a array<int>")
    assert_same_rows(
        df.select(prefix_scan(col("a"), lambda a, b: a + b)),
        [(list(accumulate(values)),) for values in arrays],
    )


def test_global_position_is_contiguous_across_partitions(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(
            with_global_position(spark.range(500), desc("id")),
            [(i, 499 - i) for i in range(500)],
        )


def test_partition_totals_are_broadcast_only_within_threshold(spark, monkeypatch):
    assert "BroadcastHashJoin" in physical_plan(
        with_global_position(spark.range(50), "id")
    )
    monkeypatch.setattr(offsets, "_BROADCAST_BYTES", 0)
    shuffled_df = with_global_position(spark.range(50), "id")
    assert "Broadcast" not in physical_plan(shuffled_df)
    assert_same_rows(shuffled_df, [(i, i) for i in range(50)])


@pytest.mark.parametrize("broadcast_bytes", [0, scratch.BROADCAST_BYTES])
def test_connected_components_on_path_star_and_random_graphs(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(40)] + [
        (199, leaf) for leaf in range(100, 199)
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    expected = [
        (node, min(group))
        for node, group in reference_components(range(300), edges).items()
        if node != min(group)
    ]
    assert_same_rows(
        component_roots(constant_table(spark, edges, "a long, b long")).rows.select(
            "node", "root"
        ),
        expected,
    )


@given(st.lists(st.tuples(st.integers(0, 24), st.integers(0, 24))))
def test_local_roots_returns_min_node_per_component(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    assert local_roots(left, right, 25).tolist() == [
        min(group) for group in reference_components(range(25), edges).values()
    ]


def assert_matches_tokenizer(encoder, reference_tokenizer, texts):
    expected = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert [
        ids.tolist()
        for ids in encoder.encode(pa.array(["sliced off", *texts], pa.string())[1:])
    ] == expected


@pytest.mark.parametrize("vocabulary", ["byte_vocabulary", "word_vocabulary"])
def test_cached_encoding_matches_full_text_tokenization(request, vocabulary, mixed):
    vocab_path = request.getfixturevalue(vocabulary)
    encoder = Encoder(vocab_path)
    reference_tokenizer = Tokenizer.from_file(vocab_path)
    assert_matches_tokenizer(
        encoder, reference_tokenizer, [text for _, text, _ in mixed]
    )

    @settings(max_examples=1500, deadline=None)
    @given(
        st.lists(
            st.lists(
                st.sampled_from(FRAGMENTS) | st.just(" ") | st.text(max_size=2)
            ).map("".join),
            max_size=4,
        )
    )
    def check_generated_texts(texts):
        assert_matches_tokenizer(encoder, reference_tokenizer, texts)

    check_generated_texts()


def test_small_cache_and_chunk_sizes_preserve_token_ids(byte_vocabulary, monkeypatch):
    monkeypatch.setattr(tokenizer, "CACHED_WORDS", 50)
    monkeypatch.setattr(tokenizer, "_CHUNK_BYTES", 300)
    texts = [random_text(seed % 7, 5 * seed) for seed in range(30)]
    assert_matches_tokenizer(
        Encoder(byte_vocabulary), Tokenizer.from_file(byte_vocabulary), texts
    )


def test_memory_per_cached_word_is_bounded(byte_vocabulary):
    encoder = Encoder(byte_vocabulary)
    word_count = 30_000
    texts = pa.array([" ".join(f"w{i}" for i in range(word_count))])
    initial_arrow_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        assert sum(map(len, encoder.encode(texts))) >= word_count
        python_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        python_bytes + pa.total_allocated_bytes() - initial_arrow_bytes
        < 50 * word_count
    )


def test_cache_built_from_many_chunks_avoids_tokenizer_calls(
    byte_vocabulary, monkeypatch
):
    monkeypatch.setattr(tokenizer, "_CHUNK_BYTES", 10)
    encoder = Encoder(byte_vocabulary)
    texts = [random_text(seed, 5) for seed in range(600)]
    list(encoder.encode(pa.array(texts)))
    monkeypatch.delattr(encoder, "_tokenizer")
    assert_matches_tokenizer(encoder, Tokenizer.from_file(byte_vocabulary), texts)


def test_falls_back_to_full_text_when_word_splitting_is_unsupported(
    byte_vocabulary, tmp_path
):
    reference_tokenizer = Tokenizer.from_file(byte_vocabulary)
    reference_tokenizer.normalizer = normalizers.Prepend("_")
    reference_tokenizer.save(vocab_path := str(tmp_path / "prefixed.json"))
    assert_matches_tokenizer(
        Encoder(vocab_path), reference_tokenizer, ["one two, three.", " four five", ""]
    )

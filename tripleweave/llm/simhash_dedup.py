"""Near-duplicate detection with SimHash and multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012).

Two fingerprints within Hamming distance r differ by at most r // m bits in at least one of their m segments. Each
segment is therefore indexed in a hash table. Candidates are found by probing a small Hamming ball around each
segment, then verified using the full distance.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tripleweave.llm.common.columns import document_key, text_or_empty
from tripleweave.llm.common.components import component_roots, replace_with_roots
from tripleweave.llm.common.tasks import add_package_to_worker_path, local_roots
from tripleweave.operators.joins import skew_join
from tripleweave.storage.scratch import Saved, materialize

HASH_SEED = 42
# Two segments keep the hash tables sparse for up to billions of documents.
SEGMENTS, SEGMENT_BITS = 2, 32


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: the id, ``fingerprint`` (64 bits as a long), ``component_id`` (the component's
    smallest id), ``kept`` (true for the component's representative document) and ``doc_key``. The search is exact.

    Null and blank texts have a fingerprint of zero and are matched like any other text. Texts are never truncated.
    Duplicate rows get identical results. Null ids sort last, and ties on id are broken by text hash.
    Other columns are ignored. Empty input produces empty output.
    """
    add_package_to_worker_path(docs.sparkSession)
    texts = docs.select(
        document_key(id_column, text_column),
        text_or_empty(text_column).cast("binary").alias("text"),
    )
    schema = texts.selectExpr("doc_key", "0L AS fingerprint").schema
    fingerprints = materialize(
        texts.mapInArrow(
            partial(_compute_fingerprints, shingle_words=shingle_words), schema
        )
    )

    roots = component_roots(
        find_hamming_links(fingerprints.select("fingerprint"), max_distance)
    )
    members = replace_with_roots(
        fingerprints.withColumn("root", col("fingerprint")), "root", roots
    )
    representatives = members.groupBy("root").agg(
        expr("min_by(doc_key, struct(doc_key.id IS NULL, doc_key)) AS keeper")
    )
    return skew_join(members, representatives, "root").select(
        col("doc_key.id").alias(id_column),
        "fingerprint",
        col("keeper.id").alias("component_id"),
        expr("doc_key = keeper AS kept"),
        "doc_key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one row per :func:`simhash_groups` component, preserving all columns.

    Ties between rows with the same id and text are broken by a hash of the full row. Texts are not shuffled if the
    duplicate keys are small enough to broadcast, and are shuffled once otherwise. A representative that appears in
    multiple rows requires a second pass.
    """
    groups = simhash_groups(
        docs, shingle_words, max_distance, id_column=id_column, text_column=text_column
    )
    keyed_docs = docs.select(
        document_key(id_column, text_column), struct("*").alias("document")
    )
    duplicate_keys = Saved(
        groups.groupBy("doc_key", "kept")
        .count()
        .filter("NOT kept OR count > 1")
        .drop("count"),
        repeated_keepers=count_if("kept"),
    )
    deduplicated = keyed_docs.join(
        duplicate_keys.broadcast_if_small(), "doc_key", "left_anti"
    )
    if duplicate_keys.metrics["repeated_keepers"]:
        representative_copies = keyed_docs.join(
            Saved(duplicate_keys.rows.filter("kept")).broadcast_if_small(),
            "doc_key",
            "left_semi",
        )
        rank = row_number().over(
            Window.partitionBy("doc_key").orderBy(
                xxhash64(col("document").cast("string"))
            )
        )
        deduplicated = deduplicated.union(
            representative_copies.withColumn("rank", rank)
            .filter("rank = 1")
            .drop("rank")
        )
    return deduplicated.select("document.*")


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of UTF-8 text by bitwise majority vote over the XXH64 hashes of its word shingles.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is treated as a single shingle.
    The fingerprint is returned as a signed long.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def find_hamming_links(
    fingerprints: DataFrame, max_distance: int, posting_list_size: int = 128
) -> DataFrame:
    """Return edges ``a, b`` that give the same connected components as all pairs within ``max_distance`` bits.

    Fingerprints are deduplicated before the search. Skewed buckets are salted into posting lists of about
    ``posting_list_size`` entries, and each probe fetches whole lists. Each batch of matches is reduced to at most one
    edge per fingerprint before it is emitted.
    """
    table_size = 2**SEGMENT_BITS
    bucket_keys = [
        shiftrightunsigned("fingerprint", segment * SEGMENT_BITS).bitwiseAND(
            table_size - 1
        )
        + segment * table_size
        for segment in range(SEGMENTS)
    ]
    entries = materialize(fingerprints.distinct()).select(
        "fingerprint", explode(array(*bucket_keys)).alias("slot")
    )
    skewed_buckets = Saved(
        entries.groupBy("slot")
        .agg(ceil(count("*") / posting_list_size).alias("lists"))
        .filter("lists > 1")
    )
    posting_lists = (
        entries.join(skewed_buckets.broadcast_if_small(), "slot", "left")
        .groupBy(
            "slot", expr("pmod(xxhash64(fingerprint), coalesce(lists, 1)) AS salt")
        )
        .agg(collect_list("fingerprint").alias("members"))
    )

    # Hamming distance is symmetric, so each bucket only needs to probe buckets with an equal or smaller key.
    probes = (
        entries.withColumn(
            "flips", explode(lit(hamming_ball(SEGMENT_BITS, max_distance // SEGMENTS)))
        )
        .filter("(slot ^ flips) <= slot")
        .selectExpr("fingerprint", "slot ^ flips AS slot")
    )
    candidates = probes.join(posting_lists.hint("merge"), "slot").filter(
        "size(members) > 1 OR members[0] != fingerprint"
    )
    return candidates.select("fingerprint", "members").mapInArrow(
        partial(_verify_candidates, max_distance=max_distance), "a long, b long"
    )


def hamming_ball(n_bits: int, radius: int) -> list[int]:
    """Return all bitmasks of width ``n_bits`` with at most ``radius`` bits set."""
    return [
        sum(1 << bit for bit in set_bits)
        for distance in range(radius + 1)
        for set_bits in combinations(range(n_bits), distance)
    ]


def _compute_fingerprints(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = [simhash(text.as_py(), shingle_words) for text in batch["text"]]
        yield pa.record_batch(
            {
                "doc_key": batch["doc_key"],
                "fingerprint": pa.array(fingerprints, pa.int64()),
            }
        )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        candidates = batch["members"].flatten().to_numpy()
        probes = np.repeat(
            batch["fingerprint"].to_numpy(), batch["members"].value_lengths().to_numpy()
        )
        is_match = (
            np.bitwise_count((probes ^ candidates).view(np.uint64)) <= max_distance
        )
        nodes, endpoints = np.unique(
            np.concatenate([probes[is_match], candidates[is_match]]),
            return_inverse=True,
        )
        roots = nodes[local_roots(*np.split(endpoints, 2), len(nodes))]
        yield pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents
from tests.support import assert_same_rows, configured
from tripleweave.llm import queries


def test_pipeline_applies_each_stage_and_packs_in_curriculum_order(
    spark, small, tmp_path
):
    docs = queries.read_table(spark, small, "documents")
    stage_outputs = []
    input_dtypes = docs.dtypes
    input_count = docs.count()
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        with configured(
            spark,
            {
                "spark.sql.adaptive.coalescePartitions.enabled": str(
                    name != "source_mixing"
                )
            },
        ):
            stage(spark, docs, small).write.parquet(output_dir := str(tmp_path / name))
        docs = spark.read.parquet(output_dir)
        stage_outputs.append(pq.read_table(output_dir).to_pylist())
    filtered, cleaned, deduplicated, scheduled, pieces = stage_outputs

    assert input_count > len(filtered) == len(cleaned) > len(deduplicated)
    line_counts = Counter(
        line for row in cleaned for line in row["text"].split("\n") if line
    )
    assert max(line_counts.values()) == 1 and all(
        row["n_chars"] == len(row["text"]) for row in cleaned
    )
    doc_counts = Counter(row["doc_id"] for row in scheduled)
    assert (
        doc_counts.keys() < {row["doc_id"] for row in deduplicated}
        and 1 < max(doc_counts.values()) <= 3
    )

    pieces.sort(key=lambda piece: (piece["sequence_id"], piece["offset"]))
    assert [piece["doc_id"] for piece in pieces if piece["start"] == 0] == [
        row["doc_id"] for row in scheduled
    ]
    assert all(piece["ids_crc32"] == zlib.crc32(piece["ids"]) for piece in pieces)
    assert_same_rows(corpus_pipeline.run(spark, small), docs)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_documents(spark, small, name, stage):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    result_df = stage(spark, docs, small)
    assert {9006, None} <= {row.doc_id for row in result_df.collect()}
    assert name == "packing" or result_df.dtypes == docs.dtypes


def test_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_fingerprints_and_checksums_match_known_values(spark, tmp_path):
    documents(spark, [(1, None), (2, " ")]).coalesce(1).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    sf_dir = str(tmp_path)
    eos_crc32 = zlib.crc32(b"\1\0\0\0")
    assert_same_rows(
        queries.simhash_duplicates(spark, sf_dir),
        [(1, "0" * 16, 1, True), (2, "0" * 16, 1, False)],
    )
    assert_same_rows(
        queries.token_file_round_trip(spark, sf_dir),
        [(1, 0, 1, eos_crc32), (2, 1, 1, eos_crc32)],
    )
    expected_pieces = [
        (1, 0, 1, zlib.crc32(bytes(4)), 1, 0, 0),
        (2, 0, 2, zlib.crc32(bytes([220]) + bytes(7)), 2, 0, 1),
    ]
    assert_same_rows(queries.packed_pieces(spark, sf_dir), expected_pieces)

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from tests.llm.support import documents, random_text
from tests.support import assert_same_rows, configured
from tripleweave.llm.packing import ID_TYPE, assemble_sequences, pack_documents


def test_packed_sequences_round_trip_to_document_tokens(spark, mixed, byte_vocabulary):
    pieces_df = pack_documents(
        documents(spark, mixed).repartition(4),
        byte_vocabulary,
        end_id=0,
        sequence_length=256,
    )
    sequences = (
        assemble_sequences(pieces_df, pad_id=7, sequence_length=256)
        .orderBy("sequence_id")
        .collect()
    )
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert {row.n_tokens for row in sequences[:-1]} == {256}

    unpacked = []
    for row in sequences:
        ids, token_count = np.frombuffer(row.ids, ID_TYPE).tolist(), 0
        for offset, length, doc_id, start in row.boundaries:
            if start == 0:
                unpacked.append((doc_id, []))
            assert (offset, doc_id, start) == (
                token_count,
                unpacked[-1][0],
                len(unpacked[-1][1]),
            )
            unpacked[-1][1].extend(ids[offset : offset + length])
            token_count += length
        assert token_count == row.n_tokens and ids[token_count:] == [7] * (
            256 - token_count
        )

    tokenizer = Tokenizer.from_file(byte_vocabulary)
    expected = [
        (doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
        for doc_id, text, _ in mixed
    ]
    assert Counter((doc_id, *ids) for doc_id, ids in unpacked) == Counter(expected)


def test_explicit_order_determines_split_points(spark, byte_vocabulary):
    docs = documents(spark, [(3, None), (1, "a b c"), (2, "a b c d e f g h"), (4, "a")])
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        pieces_df = pack_documents(
            docs, byte_vocabulary, end_id=0, sequence_length=4, order=["doc_id"]
        )
    expected = [
        (1, 0, 4, 4, 0, 0),
        (2, 0, 4, 9, 1, 0),
        (2, 4, 4, 9, 2, 0),
        (2, 8, 1, 9, 3, 0),
        (3, 0, 1, 1, 3, 1),
        (4, 0, 2, 2, 3, 2),
    ]
    assert_same_rows(pieces_df.drop("ids"), expected)


def test_packs_in_file_name_order_regardless_of_split_assignment(
    spark, byte_vocabulary, tmp_path
):
    for name, doc_ids in {
        "00002": range(5),
        "99999": range(5, 150),
        "100000": range(150, 190),
    }.items():
        table = pa.table(
            {
                "doc_id": list(doc_ids),
                "text": [random_text(i, i % 70) or None for i in doc_ids],
            }
        )
        pq.write_table(table, tmp_path / f"part-{name}.parquet", row_group_size=10)
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "12000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        docs = spark.read.parquet(str(tmp_path))
        pieces_df = pack_documents(
            docs, byte_vocabulary, end_id=0, sequence_length=64, in_file_order=True
        )
    assert_same_rows(
        pieces_df,
        pack_documents(
            docs, byte_vocabulary, end_id=0, sequence_length=64, order=["doc_id"]
        ),
    )


def test_handles_empty_input(spark, byte_vocabulary):
    assert (
        assemble_sequences(
            pack_documents(documents(spark, []), byte_vocabulary, end_id=0), pad_id=0
        ).collect()
        == []
    )

import io
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import documents, random_text
from tests.support import assert_same_rows, configured
from tripleweave.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from tripleweave.llm.token_files import read_token_files, write_token_files


def build_seekable_file(payloads):
    writer = FrameWriter(stream := io.BytesIO())
    for payload in payloads:
        writer.append(payload)
    writer.finish()
    return stream.getvalue()


@given(st.lists(st.binary()))
def test_frames_support_random_access_and_standard_zstd_decoding(payloads):
    data = build_seekable_file(payloads)
    reader = FrameReader(io.BytesIO(data))
    assert [
        reader.read(frame_index) for frame_index in reversed(range(len(reader)))
    ] == payloads[::-1]
    assert zstandard.ZstdDecompressor().stream_reader(
        data, read_across_frames=True
    ).readall() == b"".join(payloads)


@pytest.mark.parametrize("place", [12, -1, -10, -21])
def test_detects_corruption_in_frame_footer_checksum_and_size(place):
    # Intentionally corrupt the file by flipping one bit.
    data = bytearray(build_seekable_file([b"some content of a frame"]))
    data[place] ^= 1
    with pytest.raises(CorruptFileError):
        FrameReader(io.BytesIO(data)).read(0)


def test_documents_round_trip_in_doc_id_order(spark, mixed, word_vocabulary, tmp_path):
    output_dir = tmp_path / "with space%20"
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(
            documents(spark, mixed[::-1]), str(output_dir), word_vocabulary, end_id=1
        )
    rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()

    tokenizer = Tokenizer.from_file(word_vocabulary)
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [1])
        for doc_id, text, _ in mixed
    ]
    assert_same_rows(
        [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows], expected
    )
    assert [row.doc_id for row in rows] == [
        None,
        *sorted(doc_id for doc_id, _, _ in mixed if doc_id is not None),
    ]
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )
    assert sorted(file.name for file in (output_dir / "shards").iterdir()) == [
        f"{shard:08d}.u16.zst" for shard in range(8)
    ]


def test_reads_only_requested_frames(spark, byte_vocabulary, tmp_path):
    output_dir = str(tmp_path / "tokens")
    docs = documents(spark, [(i, random_text(i, 30)) for i in range(5)])
    write_token_files(docs, output_dir, byte_vocabulary, end_id=70_000)
    intact_rows = read_token_files(spark, output_dir).filter("doc_id > 2").collect()
    assert np.frombuffer(intact_rows[0].ids, "<u4")[-1] == 70_000

    # Intentionally corrupt the first document's frame.
    (shard,) = (tmp_path / "tokens" / "shards").iterdir()
    shard.write_bytes(bytes(40) + shard.read_bytes()[40:])
    assert_same_rows(
        read_token_files(spark, output_dir, spark.range(3, 9).toDF("doc_id")),
        intact_rows,
    )
    with pytest.raises(Exception, match="CorruptFileError"):
        read_token_files(spark, output_dir).collect()


def test_writes_empty_dataset_and_rejects_overwrite(spark, byte_vocabulary, tmp_path):
    output_dir = str(tmp_path / "tokens")
    write_token_files(documents(spark, []), output_dir, byte_vocabulary, end_id=0)
    assert read_token_files(spark, output_dir).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), output_dir, byte_vocabulary, end_id=0)

"""Store tokenized corpora as compressed files with random access to individual documents.

A dataset is a folder. ``shards/<number>.u16.zst`` (``u32`` for large vocabularies) are seekable Zstandard files
with one frame of little-endian token ids per document, sorted by document id. ``index`` is a Parquet table that maps
each document id to its shard and frame. Spark commits the index after the last shard is written, so a dataset with
an index is complete.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64

from tripleweave.llm.common.columns import text_or_empty
from tripleweave.llm.common.offsets import with_partition_offsets
from tripleweave.llm.common.tasks import add_package_to_worker_path, shuffle_partitions
from tripleweave.llm.common.tokenizer import load_encoder
from tripleweave.llm.seekable import FrameReader, FrameWriter
from tripleweave.storage.files import SharedPath

_ROWS_PER_BATCH = 512
_WRITE_BUFFER_BYTES = 2**20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize every document, append ``end_id``, and write a new dataset, range-partitioned into shards by id.

    ``folder`` must not exist, and must be on a file system that both Spark and PyArrow can access from every executor.
    Task retries are idempotent: each attempt writes the same shard to a temporary file and renames it on completion.

    Null or empty text is encoded as just ``end_id``. Every row gets exactly one frame, regardless of length. Null ids
    sort first, and ties on id are broken by text hash. Other columns are ignored. Empty input produces a dataset
    with no shards.
    """
    add_package_to_worker_path(docs.sparkSession)
    root = SharedPath(docs.sparkSession, folder)
    if root.exists():
        raise FileExistsError(
            f"{folder} exists; token files are written to a new folder"
        )
    texts = docs.select(
        col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    sort_keys = "id", xxhash64("text")
    write_partition = partial(
        _write_shard,
        folder=f"{root.qualified()}/shards",
        tokenizer_file=tokenizer_file,
        end_id=end_id,
    )
    schema = f"id {texts.schema['id'].dataType.simpleString()}, shard int, id_bits int, frame long, n_tokens long"
    index = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, schema)
    )
    index.write.parquet(f"{folder}/index")


def read_token_files(
    spark: SparkSession,
    folder: str,
    requested_ids: DataFrame | None = None,
    *,
    id_column: str = "doc_id",
) -> DataFrame:
    """Read the documents in ``requested_ids`` (all by default), fetching and verifying only their frames.

    Returns the id, ``start`` (the token offset in the full, unfiltered dataset), ``n_tokens`` and ``ids``
    (binary: little-endian unsigned 32-bit integers). A corrupt frame fails the job.
    """
    add_package_to_worker_path(spark)
    index = spark.read.parquet(f"{folder}/index").withColumnRenamed(
        "shard", "partition"
    )
    frames = with_partition_offsets(index, col("n_tokens"))
    if requested_ids is not None:
        distinct_ids = requested_ids.select(
            col(id_column).alias("wanted_id")
        ).distinct()
        frames = frames.join(distinct_ids, expr("id <=> wanted_id"), "left_semi")
    # Set the partition count explicitly: index rows are much smaller than their frames, so Spark would
    # underestimate the work.
    sort_keys = "partition", "frame"
    sorted_frames = frames.repartitionByRange(
        shuffle_partitions(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    read_partition = partial(
        _read_frames, folder=f"{SharedPath(spark, folder).qualified()}/shards"
    )
    schema = f"id {index.schema['id'].dataType.simpleString()}, start long, n_tokens long, ids binary"
    return sorted_frames.mapInArrow(read_partition, schema).withColumnRenamed(
        "id", id_column
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, tokenizer_file: str, end_id: int
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    encoder = load_encoder(tokenizer_file)
    task_context = TaskContext.get()
    token_dtype = np.promote_types(
        encoder.dtype, np.min_scalar_type(end_id)
    ).newbyteorder("<")
    end_token_bytes = np.array(end_id, token_dtype).tobytes()
    id_bits = 8 * token_dtype.itemsize
    fs, path = _resolve_filesystem(folder)
    fs.create_dir(path)
    temp_path = f"{path}/_attempt-{task_context.taskAttemptId()}"

    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_WRITE_BUFFER_BYTES
    ) as stream:
        writer = FrameWriter(stream)
        for batch in chain([first_batch], batches):
            token_counts = []
            for token_ids in encoder.encode(batch["text"]):
                writer.append(
                    token_ids.astype(token_dtype, copy=False).tobytes()
                    + end_token_bytes
                )
                token_counts.append(len(token_ids) + 1)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "shard": np.full(len(batch), task_context.partitionId(), np.int32),
                    "id_bits": np.full(len(batch), id_bits, np.int32),
                    "frame": np.arange(len(writer) - len(batch), len(writer)),
                    "n_tokens": pa.array(token_counts, pa.int64()),
                }
            )
        writer.finish()
    fs.move(temp_path, _shard_path(path, task_context.partitionId(), id_bits))


def _read_frames(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(folder)
    for batch in batches:
        shard_starts = np.flatnonzero(
            np.diff(batch["partition"].to_numpy(), prepend=-1)
        )
        for shard_start, shard_end in pairwise([*shard_starts, len(batch)]):
            shard, id_bits, shard_token_offset = (
                batch[name][shard_start].as_py()
                for name in ("partition", "id_bits", "partition_start")
            )
            token_dtype = np.dtype(f"<u{id_bits // 8}")
            with fs.open_input_file(_shard_path(path, shard, id_bits)) as stream:
                reader = FrameReader(stream)
                for start in range(shard_start, shard_end, _ROWS_PER_BATCH):
                    yield _decode_frames(
                        reader,
                        batch[start : min(start + _ROWS_PER_BATCH, shard_end)],
                        token_dtype,
                        shard_token_offset,
                    )


def _decode_frames(
    reader: FrameReader,
    index_rows: pa.RecordBatch,
    token_dtype: np.dtype,
    shard_token_offset: int,
) -> pa.RecordBatch:
    frame_indices = index_rows["frame"].to_pylist()
    token_arrays = [
        np.frombuffer(reader.read(frame_index), token_dtype)
        for frame_index in frame_indices
    ]
    return pa.record_batch(
        {
            "id": index_rows["id"],
            "start": [
                shard_token_offset
                + reader.content_start(frame_index) // token_dtype.itemsize
                for frame_index in frame_indices
            ],
            "n_tokens": [len(token_ids) for token_ids in token_arrays],
            "ids": [token_ids.astype("<u4").tobytes() for token_ids in token_arrays],
        }
    )


def _shard_path(folder: str, shard: int, id_bits: int) -> str:
    return f"{folder}/{shard:08d}.u{id_bits}.zst"


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a qualified Hadoop path (not percent-encoded, unlike a URI)."""
    if urlsplit(folder).scheme == "file":
        return LocalFileSystem(), folder.removeprefix("file:")
    return FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))

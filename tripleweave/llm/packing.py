"""Sequence packing: concatenate tokenized documents and split them into fixed-length training sequences."""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    explode,
    expr,
    format_string,
    length,
    lit,
    rpad,
    sort_array,
    struct,
    transform,
)

from tripleweave.llm.common.columns import text_or_empty
from tripleweave.llm.common.offsets import with_partition_offsets
from tripleweave.llm.common.tasks import add_package_to_worker_path
from tripleweave.llm.common.tokenizer import load_encoder
from tripleweave.storage.scratch import materialize

# Token ids are serialized as binary values; read them with numpy.frombuffer(ids, ID_TYPE).
ID_TYPE = np.dtype("<u4")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 1024,
    *,
    order: Sequence[Column | str] = (),
    in_file_order: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack them into fixed-length sequences.

    The first pass tokenizes and materializes each partition with local offsets; the second adds the token counts of
    preceding partitions to get global offsets. Unless ``order`` is given, documents keep their input order and no
    shuffle is needed. Spark orders input files by size; ``in_file_order`` orders them by name instead, also without
    a shuffle, which preserves the order of a sorted table. Only the last sequence may be incomplete.

    Returns one row per chunk (the part of a document within one sequence): the id, ``start`` (token offset in the
    document), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (token offset in the sequence) and ``ids``.

    Null or empty text is encoded as just ``end_id``, and long documents span multiple sequences. Rows with null or
    duplicate ids are still packed; ties in ``order`` are broken arbitrarily. Other columns are ignored. Empty input
    produces empty output.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    if order and in_file_order:
        raise ValueError("give either order or in_file_order")
    add_package_to_worker_path(docs.sparkSession)
    if order:
        docs = docs.repartitionByRange(*order).sortWithinPartitions(*order)
    split_key = _file_split_sort_key(docs) if in_file_order else lit("")
    texts = docs.select(
        col(id_column).alias("id"),
        split_key.alias("split"),
        text_or_empty(text_column).alias("text"),
    )
    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, split string, task int, local_start long, doc_tokens long, ids binary"
    encoded = materialize(
        texts.mapInArrow(
            partial(_tokenize_batches, tokenizer_file=tokenizer_file, end_id=end_id),
            schema,
        )
    )

    bytes_per_token = ID_TYPE.itemsize
    sequence_ids = expr(
        f"sequence(doc_start DIV {sequence_length}, (doc_end - 1) DIV {sequence_length})"
    )
    return (
        with_partition_offsets(
            encoded.withColumn("partition", struct("split", "task")), col("doc_tokens")
        )
        .selectExpr(
            "*",
            "partition_start + local_start AS doc_start",
            "doc_start + doc_tokens AS doc_end",
        )
        .withColumn("sequence_id", explode(sequence_ids))
        .selectExpr(
            "*",
            f"sequence_id * {sequence_length} AS window_start",
            "greatest(doc_start, window_start) AS cut",
        )
        .selectExpr(
            "id",
            "cut - doc_start AS start",
            f"least(doc_end, window_start + {sequence_length}) - cut AS length",
            "doc_tokens",
            "sequence_id",
            "cut - window_start AS offset",
            f"substring(ids, int({bytes_per_token} * start + 1), int({bytes_per_token} * length)) AS ids",
        )
        .withColumnRenamed("id", id_column)
    )


def assemble_sequences(
    chunks: DataFrame,
    pad_id: int,
    sequence_length: int = 1024,
    *,
    id_column: str = "doc_id",
) -> DataFrame:
    """Combine the chunks from :func:`pack_documents` into ``sequence_id, ids, n_tokens, boundaries`` rows.

    ``ids`` is padded to ``sequence_length``. ``boundaries`` lists each chunk's ``offset``, ``length``, id and
    ``start``, so a trainer can reset attention masks and position ids at document boundaries.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "length", id_column, "start", "ids"))
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            rpad(
                ids,
                sequence_length * ID_TYPE.itemsize,
                lit(np.array(pad_id, ID_TYPE).tobytes()),
            ).alias("ids"),
            "n_tokens",
            transform("pieces", lambda chunk: chunk.dropFields("ids")).alias(
                "boundaries"
            ),
        )
    )


def _file_split_sort_key(docs: DataFrame) -> Column:
    """Return a string key that sorts file splits in write order, or an empty string for non-file sources."""
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return lit("")
    # Part numbers can exceed their zero-padded width, so sort by file name length first.
    file_name = metadata["file_name"]
    return format_string(
        "%04d %s %019d", length(file_name), file_name, metadata["file_block_start"]
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = load_encoder(tokenizer_file)
    eos_bytes = np.array(end_id, ID_TYPE).tobytes()
    split_offsets, rows_per_batch = Counter(), 512
    for batch in batches:
        encoded_docs = encoder.encode(batch["text"])
        for row_offset in range(0, len(batch), rows_per_batch):
            rows = batch.slice(row_offset, rows_per_batch)
            ids = [
                tokens.astype(ID_TYPE).tobytes() + eos_bytes
                for tokens in islice(encoded_docs, len(rows))
            ]
            token_counts = np.fromiter(map(len, ids), np.int64) // ID_TYPE.itemsize
            local_starts = np.empty_like(token_counts)
            for i, split_key in enumerate(rows["split"].to_pylist()):
                local_starts[i] = split_offsets[split_key]
                split_offsets[split_key] += token_counts[i]
            yield pa.record_batch(
                {
                    "id": rows["id"],
                    "split": rows["split"],
                    "task": np.full(
                        len(rows), TaskContext.get().partitionId(), np.int32
                    ),
                    "local_start": local_starts,
                    "doc_tokens": token_counts,
                    "ids": pa.array(ids, pa.binary()),
                }
            )

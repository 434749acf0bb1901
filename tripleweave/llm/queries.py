"""Queries that run each operator with its production settings on a folder of ``<table>.parquet`` tables.

The queries summarize operator results as counts and digests. Call the operator directly to get the underlying texts,
spans and files. Tokenizers are loaded from the folder set in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, crc32, expr, get, sha2

from tripleweave.llm.chat import render_speaker_perspectives
from tripleweave.llm.common.offsets import with_global_position
from tripleweave.llm.embedding_dedup import dedup_embeddings
from tripleweave.llm.license_templates import MENTIONS, NOTICES
from tripleweave.llm.licenses import scan_licenses
from tripleweave.llm.mixing import schedule_documents
from tripleweave.llm.packing import pack_documents
from tripleweave.llm.pii import find_personal_data, fit_span_model, synthetic_examples
from tripleweave.llm.pii.candidates import STRICT_GENERATORS
from tripleweave.llm.quality import evaluate_document_quality
from tripleweave.llm.simhash_dedup import simhash_groups
from tripleweave.llm.token_files import read_token_files, write_token_files
from tripleweave.storage.scratch import new_scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group ``embeddings`` at a cosine similarity threshold of 0.95: ``vec_id, n_links, component_id, kept``."""
    return dedup_embeddings(read_table(spark, folder, "embeddings"), min_cosine=0.95)


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report PII per document: strict span counts by kind (``n_email``, ...), ``base_sha256`` and all ``spans``.

    Spans are formatted as comma-separated ``kind:start:end`` values, and ``base_sha256`` is the digest of the strict
    spans. The model is trained on synthetic examples.
    """

    def format_spans(spans_column: str) -> Column:
        return expr(
            f"concat_ws(',', transform({spans_column}, span -> concat_ws(':', span.kind, span.start, span.end)))"
        )

    detections = find_personal_data(
        read_table(spark, folder, "documents"),
        fit_span_model(synthetic_examples(spark)),
    )
    return detections.withColumn(
        "base", expr("filter(spans, span -> span.strict)")
    ).select(
        "doc_id",
        *(
            expr(
                f"bigint(size(filter(base, span -> span.kind = '{rule.kind}'))) AS n_{rule.kind}"
            )
            for rule in STRICT_GENERATORS
        ),
        sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's license ``labels``, highest match ``score`` and explicit license mentions.

    ``n_base`` counts the explicit mentions, ``first_word`` and ``last_word`` are their minimum and maximum start
    offsets, and ``base_labels`` lists only their labels. Labels are deduplicated, sorted and comma-separated.
    """
    license_matches = scan_licenses(
        read_table(spark, folder, "documents"), MENTIONS + NOTICES
    )
    return license_matches.withColumn(
        "base", F.filter("matches", lambda match: match["template"] < len(MENTIONS))
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "concat_ws(',', sort_array(array_distinct(base.label))) AS base_labels",
        "concat_ws(',', sort_array(array_distinct(matches.label))) AS labels",
        "coalesce(array_max(matches.score), 0D) AS score",
    )


def annealing_schedules(docs: DataFrame) -> DataFrame:
    """Build a curriculum that anneals from uniform to non-uniform source weights.

    Sorted by name with nulls last, the sources have average weights of 1, 2, 3, 1, ... over the training run.
    """
    sources = with_global_position(
        docs.select(col("source").cast("string")).distinct(), asc_nulls_last("source")
    )
    return sources.selectExpr("source", "array(2D, 2D * (position % 3)) AS weights")


def curriculum_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix ``documents`` using :func:`annealing_schedules`, with a budget equal to the corpus size.

    Returns ``doc_id, size, source_size, target``, ``taken`` (words sampled from the document) and ``positions``,
    ordered by each document's first position in the mix.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return (
        schedule_documents(
            docs,
            annealing_schedules(docs),
            budget_share=1.0,
            max_epochs=3,
            carry=["doc_id"],
        )
        .selectExpr(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            "size * size(positions) AS taken",
            "positions",
        )
        .orderBy(get("positions", 0).asc_nulls_last(), "doc_id")
    )


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group ``documents`` by SimHash, using 3-word shingles and a maximum Hamming distance of 3.

    Returns ``doc_id, fingerprint, component_id, kept``.
    """
    groups = simhash_groups(
        read_table(spark, folder, "documents"), shingle_words=3, max_distance=3
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )


def token_file_round_trip(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write ``documents`` as token files, and read back ``doc_id, start, n_tokens`` and the ``ids_crc32`` of each."""
    output_dir = output_dir or new_scratch_path(spark)
    write_token_files(
        read_table(spark, folder, "documents"),
        output_dir,
        _tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        end_id=1,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Render ``conversations`` as ChatML per participant: ``conv_id, part, speaker, messages, text, loss_spans``."""
    return render_speaker_perspectives(read_table(spark, folder, "conversations"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality signals, failed rules, host-level results and ``kept`` flag.

    ``base_failed`` flags documents that are too short or too repetitive.
    """
    return evaluate_document_quality(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "arrays_overlap(failed_rules, array('too_short', 'repetitive')) AS base_failed",
        "kept",
        "concat_ws(',', failed_rules) AS failed_rules",
        "host_failure_rate",
        "host_rejected",
    )


def pack_for_training(
    docs: DataFrame, in_file_order: bool = False, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of 1,024 byte-level BPE tokens.

    Returns one row per document chunk, including its token ``ids`` and their ``ids_crc32`` checksum.
    """
    tokenizer_file = _tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    chunks = pack_documents(
        docs,
        tokenizer_file,
        end_id=0,
        sequence_length=1024,
        in_file_order=in_file_order,
    )
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed layout of ``documents``: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``."""
    return pack_for_training(
        read_table(spark, folder, "documents"), tokenizer_dir=tokenizer_dir
    ).drop("ids")


def _tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)

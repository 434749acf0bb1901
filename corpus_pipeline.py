"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages except the
last preserve the input schema, so extra columns pass through regardless of name. See each stage's operator for how it
handles nulls, empty and very long texts, ties, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleweave.llm.mixing import in_training_order, schedule_documents
from tripleweave.llm.quality import drop_low_quality
from tripleweave.llm.queries import (
    annealing_schedules,
    pack_for_training,
    read_table,
    without_repeated_lines,
)
from tripleweave.llm.simhash_dedup import drop_near_duplicates
from tripleweave.storage.scratch import Saved, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null and empty texts) or come from a rejected source."""
    return drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping one per group of matching lines. Rows are retained even if their text ends up empty."""
    return without_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the smallest ID. Null and blank texts form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, repeated as the curriculum schedules. Documents with no words are skipped."""
    scheduled_df = schedule_documents(
        docs, annealing_schedules(docs), budget_share=1.0, max_epochs=3
    )
    return in_training_order(scheduled_df).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, in file order and return the pieces with their token IDs."""
    return pack_for_training(docs, in_file_order=True)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output to shared storage for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = None
    for _, stage in STAGES:
        with scratch_scope() as retain:
            checkpoint = retain(Saved(stage(spark, docs, sf_dir), replaces=checkpoint))
        docs = checkpoint.rows
    return docs

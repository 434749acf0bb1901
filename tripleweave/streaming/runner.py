"""Run streaming queries that write to ``<output>/<name>/table`` and checkpoint to ``<output>/<name>/progress``."""

import threading
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tripleweave.sources import Sources
from tripleweave.storage.batches import BatchTable
from tripleweave.storage.tables import resolve_output_root

STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would require a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# When state partitions outnumber cores, flush and unload each store on commit so that only active ones use memory.
LARGE_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}

# Source file bytes per state partition. Encoded as IRIs, the rows take over 10x that size.
BUCKET_BYTES = 12 * 2**20

# A query copies the session config on startup, so overrides are applied only while it starts.
_conf_lock = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming job.

    Attributes:
        every: Trigger interval for a long-running job, such as ``"10 minutes"``. If unset, the job processes
            all available data and returns; rerun it with the same output to resume.
        files_per_batch: Maximum number of new files per source in each micro-batch.
        buckets: Number of state partitions. Defaults to one per ``BUCKET_BYTES`` of source files, with at
            least one per cluster core. Spark fixes this number on the first run.
        max_file_age: By default, files are accepted however late, so the stream tracks every file name in memory.
            With an age such as ``"30d"``, it evicts and skips files more than that much older than the newest file.
    """

    every: str | None = None
    files_per_batch: int | None = 10_000
    buckets: int | None = None
    max_file_age: str | None = None

    def read(self, sources: Sources, name: str, fields: Iterable[str]) -> DataFrame:
        """Read the named source as a stream using these options."""
        return sources.stream(name, fields, self.files_per_batch, self.max_file_age)

    def sized_for(self, sources: Sources, *names: str) -> "StreamOptions":
        """Return a copy with ``buckets`` derived from the current size of the named sources, unless already set."""
        num_buckets = sum(map(sources.file_bytes, names)) // BUCKET_BYTES
        return replace(
            self,
            buckets=self.buckets
            or max(num_buckets, sources.spark.sparkContext.defaultParallelism),
        )


def append_rows(
    stream_df: DataFrame, name: str, output: str | None, options: StreamOptions
) -> DataFrame:
    """Append a stream to Spark's file sink and return the full output table once the query terminates."""
    spark = stream_df.sparkSession
    root = f"{resolve_output_root(spark, output)}/{name}"
    _run_query(
        spark,
        stream_df.writeStream.format("parquet").option("path", f"{root}/table"),
        root,
        options,
    )
    return spark.read.schema(stream_df.schema).parquet(f"{root}/table")


def append_changelog(
    stream_df: DataFrame,
    output_mode: str,
    name: str,
    output: str | None,
    options: StreamOptions,
    transform_batch: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Append each micro-batch emitted in ``output_mode`` and return the full changelog with its ``batch`` column."""
    spark = stream_df.sparkSession
    root = f"{resolve_output_root(spark, output)}/{name}"
    table = BatchTable(spark, f"{root}/table", transform_batch(stream_df).schema)
    writer = stream_df.writeStream.foreachBatch(
        lambda df, batch_id: table.append_once(transform_batch(df), batch_id)
    )
    _run_query(spark, writer.outputMode(output_mode), root, options)
    return table.read()


def _run_query(
    spark: SparkSession, writer: DataStreamWriter, root: str, options: StreamOptions
) -> None:
    num_cores = spark.sparkContext.defaultParallelism
    num_buckets = options.buckets or num_cores
    conf_overrides = STATE_STORE_CONF | {
        "spark.sql.shuffle.partitions": str(num_buckets)
    }
    if num_buckets > num_cores:
        conf_overrides |= LARGE_STATE_STORE_CONF
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    with _conf_lock:
        previous_conf = {key: spark.conf.get(key, None) for key in conf_overrides}
        try:
            for key, value in conf_overrides.items():
                spark.conf.set(key, value)
            query = (
                writer.option("checkpointLocation", f"{root}/progress")
                .trigger(**trigger)
                .start()
            )
        finally:
            for key, value in previous_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
    query.awaitTermination()

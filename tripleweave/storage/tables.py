"""Publish DataFrames as clustered catalog tables, and exports as directories at a fixed path."""

import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tripleweave.storage.files import SharedPath
from tripleweave.storage.versions import ConcurrentWriteError, VersionedFolder

# Concurrent jobs in one session may publish the same table; for example, every build publishes the users table.
_catalog_lock = threading.Lock()

# Serialize partition size overrides so that each one restores the session's original config.
_split_lock = threading.Lock()

# In a hash table, triples take about 15x their on-disk size.
SPLIT_BYTES = 8 * 2**20

# Source file bytes per range partition. The resulting triples, including inferred ones, are about 40x that size.
PARTITION_BYTES = 4 * 2**20

# Marker file for export directories written by this library. Bulk loaders skip names that start with an underscore.
_EXPORT_MARKER = "_EXPORT"


def resolve_output_root(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` or a new warehouse path, since published results must outlive scratch data."""
    return (
        output
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/tripleweave/{uuid.uuid4().hex}"
    )


def output_folder(
    spark: SparkSession, output: str | None, name: str
) -> VersionedFolder:
    """Open the versioned directory at ``<output>/<name>``."""
    return VersionedFolder(spark, f"{resolve_output_root(spark, output)}/{name}")


@contextmanager
def exporting(spark: SparkSession, output: str, name: str) -> Iterator[str]:
    """Yield a staging directory and rename it to ``<output>/<name>`` if the block succeeds.

    Any previous export is archived under ``<output>/_earlier``, where a retention job may expire it.
    """
    target = SharedPath(spark, f"{output}/{name}")
    run_id = f"{name}-{uuid.uuid4().hex}"
    if target.exists() and _EXPORT_MARKER not in target.child_names():
        raise FileExistsError(
            f"{output}/{name} is not an earlier export, so it is not replaced"
        )
    staging_dir = f"{output}/_drafts/{run_id}"
    yield staging_dir
    SharedPath(spark, f"{staging_dir}/{_EXPORT_MARKER}").create_text("")
    if target.exists():
        target.move_to(SharedPath(spark, f"{output}/_earlier/{run_id}"))
    if not SharedPath(spark, staging_dir).move_to(target):
        raise ConcurrentWriteError(
            f"{output}/{name} was written by another run; this export is in {staging_dir}"
        )


def cluster(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition and sort ``df`` by ``keys`` so that readers can skip files using min/max statistics.

    The input partition ID is added as the last range key, so duplicate rows can spread across several files.
    """
    return df.repartitionByRange(*keys, spark_partition_id()).sortWithinPartitions(
        *keys
    )


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size at ``SPLIT_BYTES``, or at the session's limit if that is lower."""
    with _split_lock, _cap_conf(
        spark, "spark.sql.files.maxPartitionBytes", SPLIT_BYTES
    ):
        yield


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Like :func:`small_splits`, but also cap AQE's target size for coalesced shuffle partitions at ``SPLIT_BYTES``."""
    with small_splits(spark), _cap_conf(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", SPLIT_BYTES
    ):
        yield


def estimate_range_partitions(spark: SparkSession, source_bytes: int) -> int | None:
    """Return a partition count of one per ``PARTITION_BYTES`` of input, or None if the session default suffices."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = source_bytes // PARTITION_BYTES
    return (
        num_partitions
        if num_partitions
        > int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
        else None
    )


def save_table(
    df: DataFrame,
    name: str,
    output: str | None,
    comment: str,
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` under ``output``, register it as the catalog table ``name`` and return that table.

    The table's contents are replaced by switching its location to the new files once the write completes.
    """
    spark = df.sparkSession
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"{name} is a view or a managed table, which is never replaced; choose another name"
        )
    with output_folder(spark, output, name).replacing() as data_dir:
        (cluster(df, cluster_by) if cluster_by else df).write.parquet(data_dir)
    with _catalog_lock:
        _set_table_location(name, data_dir, df, comment)
        return spark.table(name)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a table by catalog name, or by its ``<output>/<name>`` path if the catalog is not persistent."""
    return (
        spark.read.parquet(VersionedFolder(spark, table).current())
        if "/" in table
        else spark.table(table)
    )


def _cap_conf(
    spark: SparkSession, setting: str, max_bytes: int
) -> AbstractContextManager[None]:
    current_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(spark.conf.get(setting))
    return _override_conf(spark, setting, min(current_bytes, max_bytes))


@contextmanager
def _override_conf(spark: SparkSession, setting: str, value: int) -> Iterator[None]:
    previous_value = spark.conf.get(setting, None)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, previous_value)


def _set_table_location(name: str, folder: str, df: DataFrame, comment: str) -> None:
    """Point an external table at ``folder``, (re)creating it only if it is missing or its schema has changed."""
    spark = df.sparkSession
    sql_args = {"name": name, "folder": folder, "comment": comment}
    if spark.catalog.tableExists(name):
        columns = spark.sql("DESCRIBE TABLE IDENTIFIER(:name)", sql_args).collect()
        if [(column.col_name, column.data_type) for column in columns] == df.dtypes:
            spark.sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder", sql_args)
            spark.sql("COMMENT ON TABLE IDENTIFIER(:name) IS :comment", sql_args)
            return
        spark.sql("DROP TABLE IDENTIFIER(:name)", sql_args)
    spark.catalog.createTable(name, folder, "parquet", df.schema, comment)

"""Per-key ranking that scales to skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from tripleweave.storage.scratch import materialize


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per key, with a 1-based row number in ``place``.

    Spark applies the limit within each input partition before the shuffle, so a key's task receives
    at most ``limit`` rows per partition, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def rank_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based row number per key in ``place``, without shuffling all of a key's rows to one task.

    Rows are range-partitioned and numbered within each partition, then offset by a running total of partition counts.
    """
    row_id = monotonically_increasing_id()
    sorted_df = materialize(
        df.repartitionByRange(key, *order_by)
        .sortWithinPartitions(key, *order_by)
        .select("*", spark_partition_id().alias("_range"), row_id.alias("_position"))
    )
    running_count = F.sum("_rows").over(Window.partitionBy(key).orderBy("_range"))
    offsets = (
        sorted_df.groupBy(key, "_range")
        .agg(count("*").alias("_rows"), F.max("_position").alias("_last"))
        .select(key, "_range", (running_count - col("_last")).alias("_offset"))
    )
    return sorted_df.join(offsets, [key, "_range"]).select(
        *df.columns, expr("_position + _offset AS place")
    )

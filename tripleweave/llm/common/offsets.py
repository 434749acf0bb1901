"""Global row numbers and offsets, computed in two passes without moving the table to a single partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tripleweave.storage.scratch import Saved, materialize

# Number of low bits in monotonically_increasing_id() that hold the row number within a partition.
_ROW_BITS = 33
# Fits over a million partitions. The threshold is high because the fallback shuffles the whole table.
_BROADCAST_BYTES = 256 * 2**20


def with_partition_offsets(df: DataFrame, size: Column) -> DataFrame:
    """Add ``partition_start``, the sum of ``size`` over all rows with a lower ``partition`` value.

    ``df`` is read twice, so it must be materialized. The single-partition window only processes one row per task
    or file split of the job that wrote ``df``, and its result is broadcast only after a size check.
    """
    totals_df = df.groupBy("partition").agg(F.sum(size).alias("total"))
    offset = F.sum("total").over(Window.orderBy("partition")) - col("total")
    offsets = Saved(totals_df.select("partition", offset.alias("partition_start")))
    return df.join(offsets.broadcast_if_small(_BROADCAST_BYTES), "partition")


def with_global_position(df: DataFrame, *order: Column | str) -> DataFrame:
    """Add ``position``, a zero-based row number in the given order. Tie order is arbitrary but fixed once assigned."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    index_columns = {
        "partition": spark_partition_id(),
        "position": monotonically_increasing_id() % 2**_ROW_BITS,
    }
    indexed_df = with_partition_offsets(
        materialize(sorted_df.withColumns(index_columns)), lit(1)
    )
    return indexed_df.select(
        *df.columns, expr("partition_start + position AS position")
    )

"""Operators for querying current and point-in-time state from a changelog."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    isnotnull,
    lag,
    max_by,
    min_by,
    struct,
    timestamp_diff,
)

from tripleweave.functions.text import timestamp_ntz_literal
from tripleweave.operators.joins import skew_join


def latest_per_key(
    changelog: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ranked by ``order_by``; nulls rank lowest.

    List the sequence column first, followed by any tie-breakers. Partial aggregation reduces every input
    partition to one row per key before the shuffle.
    """
    value_columns = [name for name in changelog.columns if name not in keys]
    latest = changelog.groupBy(*keys).agg(
        max_by(struct(*value_columns), struct(*order_by)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*changelog.columns)


def with_adjacent_value(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    value_column: str,
    output_column: str,
    later: bool = False,
) -> DataFrame:
    """Add ``output_column`` with the lag of ``value_column`` within each key, or its lead if ``later`` is true.

    Timestamps must be unique within a key. To limit skew, rows are sorted in hourly buckets, and only one row per
    hour is shuffled to the task that handles the whole key.
    """

    def build_sort_order(column: str) -> Column:
        return desc(column) if later else asc(column)

    bucketed = df.withColumn(
        "_hour",
        timestamp_diff("HOUR", timestamp_ntz_literal("1970-01-01"), time_column),
    )
    bucket_keys = [*keys, "_hour"]
    boundary_values = bucketed.groupBy(*bucket_keys).agg(
        (min_by if later else max_by)(value_column, time_column).alias(value_column)
    )
    initial_values = boundary_values.withColumn(
        value_column,
        lag(value_column).over(
            Window.partitionBy(*keys).orderBy(build_sort_order("_hour"))
        ),
    )
    hour_window = Window.partitionBy(*bucket_keys).orderBy(
        isnotnull(time_column), build_sort_order(time_column)
    )
    return (
        bucketed.unionByName(initial_values, allowMissingColumns=True)
        .select(*df.columns, lag(value_column).over(hour_window).alias(output_column))
        .filter(isnotnull(time_column))
    )


def join_as_of(
    events: DataFrame,
    changelog: DataFrame,
    keys: Sequence[str],
    event_time: str,
    version_time: str,
    values: Sequence[str],
) -> DataFrame:
    """As-of join ``events`` to ``changelog`` on ``keys``, adding the ``version_time`` and ``values`` columns.

    Each event matches the latest version at or before ``event_time``, with ties broken by the greatest ``values``.
    Versions with a null timestamp are ignored, and events that precede every version get nulls. Both time columns
    must be timezone-naive.

    To avoid a range join between events and versions, each key's timeline is split into hourly buckets. One pass
    over the buckets finds the initial version of each, and the buckets are then forward-filled independently.
    """
    version = struct(version_time, *values)
    changes = changelog.select(
        *keys, col(version_time).alias(event_time), version.alias("_version")
    )
    timeline = (
        changes.unionByName(events.select(*keys, event_time), allowMissingColumns=True)
        .filter(col(event_time).isNotNull())
        .groupBy(*keys, event_time)
        .agg(F.max("_version").alias("_version"))
        .withColumn(
            "_hour",
            timestamp_diff("HOUR", timestamp_ntz_literal("1970-01-01"), event_time),
        )
    )

    preceding_hours_window = (
        Window.partitionBy(*keys)
        .orderBy("_hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_versions = (
        timeline.groupBy(*keys, "_hour")
        .agg(F.max("_version").alias("_version"))
        .withColumn("_version", F.max("_version").over(preceding_hours_window))
    )

    hour_window = Window.partitionBy(*keys, "_hour").orderBy(
        col(event_time).asc_nulls_first()
    )
    effective_versions = timeline.unionByName(
        initial_versions, allowMissingColumns=True
    ).select(*keys, event_time, F.max("_version").over(hour_window).alias("_version"))
    return skew_join(events, effective_versions, [*keys, event_time], "left").select(
        *events.columns, "_version.*"
    )

"""Curriculum-based data mixing, with source weights that vary during training.

A schedule lists a source's weights at evenly spaced positions from the start (0) to the end (1) of training, with
linear interpolation between them. Its integral is the source's cumulative demand. Each source's documents are
concatenated in a seeded random order that repeats every epoch, and each document is scheduled at the position where
cumulative demand reaches its midpoint.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    element_at,
    explode,
    expr,
    floor,
    forall,
    greatest,
    least,
    lit,
    raise_error,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tripleweave.llm.common.columns import (
    index_range,
    let,
    prefix_scan,
    text_or_empty,
    words,
)
from tripleweave.storage.scratch import Saved, materialize

# Split each source into this many hash slices per shuffle partition, so the largest source spans all partitions.
_SLICES_PER_PARTITION = 8


def schedule_documents(
    docs: DataFrame,
    schedules: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    *,
    seed: int = 0,
    carry: Sequence[str] = ("*",),
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute how often each document is sampled and at which training positions.

    ``schedules`` has one ``source, weights`` row per source; sources without a schedule are not sampled. The budget
    is ``budget_share`` times the corpus word count, allocated in proportion to the integral of each schedule. Each
    source is capped at ``max_epochs`` times its size, and the excess is redistributed to the other sources.
    Documents are never split, so a source deviates from its target by at most half a document.

    Returns one row per input row: ``document`` (a struct of the ``carry`` columns, which may have any names),
    ``size`` (word count), ``source_size``, ``target`` (the source's word budget) and ``positions`` (one training
    position per occurrence). The result is independent of input partitioning.

    A null source is treated as a separate source. Null and blank texts have size 0 and are never scheduled.
    Duplicate rows and null ids are processed normally; the relative order of duplicates is unspecified. Empty input
    produces empty output.
    """
    slice_count = _SLICES_PER_PARTITION * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    doc_hash = xxhash64(lit(seed), id_column, text_column)
    slice_index = floor((doc_hash / 2.0**64 + 0.5) * slice_count)
    sized_docs = docs.select(
        struct(*carry).alias("document"),
        struct(_source_key(source_column), slice_index.alias("number")).alias("slice"),
        size(words(text_or_empty(text_column))).cast("long").alias("size"),
        doc_hash.alias("draw"),
    )

    slices = materialize(
        sized_docs.groupBy("slice").agg(F.sum("size").alias("size"))
    ).select("*", "slice.source")
    sources = (
        slices.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(_integrate_schedules(schedules), "source", "left")
    )
    slice_start = F.sum("size").over(
        Window.partitionBy("source").orderBy("slice.number")
    ) - col("size")
    plan = Saved(
        slices.select("slice", "source", slice_start.alias("slice_start"))
        .join(
            _with_targets(
                materialize(sources.fillna({"mean_weight": 0.0})),
                budget_share,
                max_epochs,
            ),
            "source",
        )
        .drop("source")
    )

    cumsum_window = (
        Window.partitionBy("slice")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    epoch_count = expr(
        f"if(size > 0, least(ceil((target - middle) / source_size), {max_epochs}), 0)"
    )
    positions = transform(
        index_range(epoch_count),
        lambda epoch: _invert_cumulative_demand(
            (col("middle") + epoch * col("source_size")) / col("target")
        ),
    )
    return (
        sized_docs.withColumn("end", F.sum("size").over(cumsum_window))
        .join(plan.broadcast_if_small(), "slice")
        .withColumn("middle", expr("slice_start + `end` - size / 2"))
        .select(
            "document", "size", "source_size", "target", positions.alias("positions")
        )
    )


def in_training_order(scheduled: DataFrame) -> DataFrame:
    """Return one ``position, document`` row per occurrence, range-sorted so output files and their rows are ordered.

    Ties are broken by document hash to keep reruns deterministic.
    """
    occurrences = scheduled.select(explode("positions").alias("position"), "document")
    return occurrences.orderBy("position", xxhash64(col("document").cast("string")))


def _source_key(source_column: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col(source_column).cast("string").alias("name")).alias("source")


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Add ``demand`` (the cumulative integral at each schedule point) and the overall ``mean_weight``."""
    raw_weights = col("weights").cast("array<double>")
    is_valid = (size(raw_weights) > 0) & forall(
        raw_weights, lambda weight: (weight >= 0) & (weight < float("inf"))
    )
    weights = when(
        is_valid,
        when(size(raw_weights) == 1, concat(raw_weights, raw_weights)).otherwise(
            raw_weights
        ),
    ).otherwise(
        raise_error("a schedule needs one or more finite weights that are not negative")
    )
    areas = expr(
        "transform(weights, (weight, i) -> if(i = 0, 0D, (weights[i - 1] + weight) / 2))"
    )
    return (
        schedules.select(_source_key("source"), weights.alias("weights"))
        .withColumn("demand", prefix_scan(areas, lambda a, b: a + b))
        .withColumn("mean_weight", expr("element_at(demand, -1) / (size(weights) - 1)"))
    )


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add ``target`` by water-filling: increase words per unit weight until uncapped sources fill the budget."""
    max_words = col("source_size") * float(max_epochs)
    weight = col("mean_weight")
    scale = 0.0
    while True:
        is_capped = weight * scale > max_words
        remaining_budget = F.sum("source_size") * budget_share - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        (next_scale,) = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", least(weight * scale, max_words))
        scale = next_scale


def _invert_cumulative_demand(fraction: Column) -> Column:
    """Return the training position at which cumulative demand reaches ``fraction`` of the source's target."""
    weights = col("weights")
    demand = col("demand")
    segment_count = size("weights") - 1
    target_area = fraction * element_at(demand, -1)

    def solve_position(segment: Column) -> Column:
        # Solve weight * x + slope * x^2 / 2 = remainder, using a form that also works when the slope is zero.
        weight = weights[segment]
        slope = weights[segment + 1] - weights[segment]
        remainder = target_area - demand[segment]
        weight_at_root = sqrt(
            greatest(weight * weight + 2 * slope * remainder, lit(0.0))
        )
        return (
            segment + zeroifnull(try_divide(2 * remainder, weight + weight_at_root))
        ) / segment_count

    return let(
        least(size(F.filter(demand, lambda area: area <= target_area)), segment_count)
        - 1,
        solve_position,
    )

"""Column expressions for documents, words and arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    floor,
    get,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)


def document_key(id_column: str, text_column: str) -> Column:
    """Build ``doc_key``, a join key that matches results to documents even if ids are null or duplicated."""
    return struct(
        col(id_column).alias("id"), xxhash64(text_column).alias("text_hash")
    ).alias("doc_key")


def text_or_empty(text_column: str) -> Column:
    return coalesce(col(text_column).cast("string"), lit(""))


def digest(value: Column) -> Column:
    """Compute a 128-bit hash, wide enough to make collisions negligible across trillions of values."""
    return struct(xxhash64(value).alias("high"), xxhash64(lit(1), value).alias("low"))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(r"\S++"), 0)


def index_range(count: Column) -> Column:
    """Return an array of the integers in ``[0, count)``."""
    return when(count > 0, sequence(lit(0), count.cast("int") - 1)).otherwise(
        F.array().cast("array<int>")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it on every lambda call."""
    return transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array without nulls. ``combine`` must be associative.

    The stride doubles at each step (Hillis-Steele), so the cost is O(n log n), versus O(n^2) for repeated appends.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda x, i: coalesce(combine(get(acc, i - stride), x), x)
        )

    return let(
        values,
        lambda array: aggregate(
            index_range(floor(log2(size(array))) + 1), array, scan_step
        ),
    )

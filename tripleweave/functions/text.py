"""Helpers for formatting values as literals and normalizing text for comparison."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    replace,
    rpad,
    split_part,
    substring_index,
    timestamp_add,
    to_json,
    translate,
    unix_micros,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tripleweave.functions.iri import as_column


def sql_string(text: str) -> str:
    """Quote text for use in a Spark SQL expression."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z only. ``lower`` would also map characters such as the Kelvin sign to ASCII."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def utc_wall_time(timestamp: Column | str) -> Column:
    """Convert a zoned timestamp to a ``timestamp_ntz`` in UTC, regardless of the session time zone."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), timestamp_ntz_literal("1970-01-01")
    )


def timestamp_ntz_literal(text: str) -> Column:
    """Parse a string such as ``2026-03-15 00:00:00`` as a ``timestamp_ntz`` literal."""
    return lit(text).cast("timestamp_ntz")


def iso_timestamp(timestamp: Column | str) -> Column:
    """Format a UTC ``timestamp_ntz`` as ISO 8601, for example ``2026-01-31T08:05:00.000000Z``.

    ``date_format`` applies the session time zone and would shift times that fall in a
    daylight-saving gap, so the result is built from a plain string cast.
    """
    text = as_column(timestamp).cast("string")
    seconds = replace(substring_index(text, ".", 1), lit(" "), lit("T"))
    fraction = rpad(split_part(text, lit("."), lit(2)), 6, "0")
    return concat(seconds, lit("."), fraction, lit("Z"))


def literal_text(value: Column, data_type: DataType) -> Column:
    """Serialize a value of any Spark type as the text of a plain RDF literal."""
    match data_type:
        case TimestampNTZType():
            return iso_timestamp(value)
        case TimestampType():
            return iso_timestamp(utc_wall_time(value))
        case BinaryType():
            return F.hex(value)
        case ArrayType() | MapType() | StructType():
            return to_json(value)
        case _:
            return value.cast("string")

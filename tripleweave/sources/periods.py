"""Time filters for point-in-time and incremental reads of the log sources."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull

from tripleweave.functions.text import timestamp_ntz_literal
from tripleweave.sources.reader import Sources
from tripleweave.sources.schemas import LOG_TIME_COLUMNS


def filter_logs_before(sources: Sources, cutoff: str) -> Sources:
    """Filter all logs to rows before ``cutoff``. Rows with a null timestamp are treated as older and kept."""

    def is_before_cutoff(name: str) -> Column:
        return isnull(LOG_TIME_COLUMNS[name]) | (
            col(LOG_TIME_COLUMNS[name]) < timestamp_ntz_literal(cutoff)
        )

    return sources.replace(
        **{
            name: sources.read(name, LOG_TIME_COLUMNS[name]).filter(
                is_before_cutoff(name)
            )
            for name in LOG_TIME_COLUMNS
        }
    )


def filter_logs_since(
    sources: Sources, cutoff: str, logs: Iterable[str] = tuple(LOG_TIME_COLUMNS)
) -> Sources:
    """Filter the sources named in ``logs`` to rows with a timestamp at or after ``cutoff``."""
    time_filters = {
        name: col(LOG_TIME_COLUMNS[name]) >= timestamp_ntz_literal(cutoff)
        for name in logs
    }
    return sources.replace(
        **{
            name: sources.read(name, LOG_TIME_COLUMNS[name]).filter(time_filters[name])
            for name in time_filters
        }
    )

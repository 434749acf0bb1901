"""Read user directory records into a typed DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripleweave.sources.reader import Sources

DIRECTORY_FIELDS = ("id", "active", "display_name", "groups.value", "emails.value")


def read_users(sources: Sources) -> DataFrame:
    """Read the user directory and return its :func:`user_records`."""
    return user_records(sources.read("user_directory", *DIRECTORY_FIELDS))


def user_records(directory: DataFrame) -> DataFrame:
    """Return all user records, with group and email structs flattened to arrays of their values."""
    return directory.select(
        *(col(path).alias(path.partition(".")[0]) for path in DIRECTORY_FIELDS)
    )

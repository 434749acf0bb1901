"""Shared helpers for access reviews: read grants, their scopes, and user-to-principal mappings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, flatten, inline

from tripleweave.functions.iri import Namespace
from tripleweave.functions.text import ascii_lower
from tripleweave.operators.frames import union_all
from tripleweave.operators.mapping import Mapping
from tripleweave.plans.mappings.definitions import CATALOGS, SCHEMATA, TABLES
from tripleweave.sources import Sources
from tripleweave.sources.schemas import LISTED_TABLE_KEY
from tripleweave.sources.users import read_users

# The privileges that allow reading a table.
READ_PRIVILEGES = ("SELECT", "ALL PRIVILEGES")

# The levels at which a grant can apply to a table, most specific first.
LEVELS = ("table", "schema", "catalog")


def read_listing_with_grants(sources: Sources, mapping: Mapping) -> DataFrame:
    """Read a mapping's source listing, validating that its key and grant columns exist."""
    return sources.read(
        mapping.source, *mapping.subject.inputs, "grants.grantee", "grants.privilege"
    )


def table_scopes(
    ns: Namespace, key_cols: Sequence[str] = LISTED_TABLE_KEY
) -> list[Column]:
    """Return the IRI columns for a table, its schema and its catalog."""
    return [
        ns.node(level, *key_cols[: 3 - depth]) for depth, level in enumerate(LEVELS)
    ]


def read_grants(sources: Sources) -> DataFrame:
    """Return ``scope, grantee, privilege`` for every grant that allows reading tables, including duplicates."""
    listing_dfs = (
        read_listing_with_grants(sources, mapping).select(
            mapping.subject.column(sources.ns).alias("scope"), "grants"
        )
        for mapping in (TABLES, SCHEMATA, CATALOGS)
    )
    return (
        union_all(listing_dfs)
        .select("scope", inline("grants"))
        .filter(col("privilege").isin(*READ_PRIVILEGES) & col("grantee").isNotNull())
        .select("scope", "grantee", "privilege")
    )


def user_principals(sources: Sources) -> DataFrame:
    """Return distinct ``user_id, principal`` pairs from each user's emails and groups, ASCII-lowercased."""
    principal = explode(
        array_compact(flatten(array_compact(array("emails", "groups"))))
    ).alias("principal")
    memberships = read_users(sources).select(col("id").alias("user_id"), principal)
    return memberships.withColumn("principal", ascii_lower("principal")).distinct()

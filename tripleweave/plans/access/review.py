"""Access reviews: effective grants, reads without a grant, orphaned assets and unused grants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_distinct,
    explode,
    lit,
    posexplode,
    zeroifnull,
)

from tripleweave.functions.text import ascii_lower
from tripleweave.ontology import platform_ontology
from tripleweave.operators.joins import filter_overlapping_pairs, skew_join
from tripleweave.plans.access.cover import (
    LEVELS,
    read_grants,
    table_scopes,
    user_principals,
)
from tripleweave.plans.inputs import SourceInput, open_graph
from tripleweave.plans.lineage.records import user_reads
from tripleweave.sources import open_sources
from tripleweave.sources.schemas import (
    LISTED_TABLE_KEY,
    SOURCE_TABLE_KEY,
    STATEMENT_KEY,
)
from tripleweave.sources.users import read_users
from tripleweave.storage.scratch import materialize


def effective_table_grants(spark: SparkSession, source: SourceInput) -> DataFrame:
    """List the grantees who can read each listed table, directly or through its schema or catalog.

    Returns ``table_iri, grantee`` and ``granted_on``, the most specific level that grants access. Groups are not
    expanded.
    """
    sources = open_sources(spark, source)
    scopes = (
        sources.read("info_tables", *LISTED_TABLE_KEY)
        .select(*LISTED_TABLE_KEY)
        .distinct()
        .select(
            sources.ns.node("table", *LISTED_TABLE_KEY).alias("table_iri"),
            posexplode(array(*table_scopes(sources.ns))).alias("level", "scope"),
        )
    )
    return (
        skew_join(scopes, read_grants(sources).drop("privilege").distinct(), "scope")
        .groupBy("table_iri", "grantee")
        .agg(lit(list(LEVELS))[F.min("level")].alias("granted_on"))
    )


def reads_without_grant(spark: SparkSession, source: SourceInput) -> DataFrame:
    """Find users who have read a listed table but have no current read grant through any email or group.

    Grants are matched at the level where they were made: exploding catalog grants to tables, or groups
    to members, would produce far more rows than the input. Returns ``user_iri, table_iri, statements, last_read``.
    """
    sources = open_sources(spark, source)
    read_stats = (
        user_reads(sources)
        .withColumnsRenamed(dict(zip(SOURCE_TABLE_KEY, LISTED_TABLE_KEY)))
        .groupBy("user_id", *LISTED_TABLE_KEY)
        .agg(
            count_distinct(*STATEMENT_KEY).alias("statements"),
            F.max("event_time").alias("last_read"),
        )
    )
    listed_tables = (
        sources.read("info_tables", *LISTED_TABLE_KEY)
        .select(*LISTED_TABLE_KEY)
        .distinct()
    )
    scope_cols = dict(zip(LEVELS, table_scopes(sources.ns)))
    reads = materialize(
        skew_join(read_stats, listed_tables, LISTED_TABLE_KEY, "left_semi")
    ).withColumns(scope_cols)

    grantees = read_grants(sources).select(
        col("scope").alias("right"), ascii_lower("grantee").alias("item")
    )
    candidates = reads.select(
        col("user_id").alias("left"), explode(array(*LEVELS)).alias("right")
    )
    authorized_pairs = materialize(
        filter_overlapping_pairs(
            candidates.distinct(),
            user_principals(sources).toDF("left", "item"),
            grantees.distinct(),
        )
    )

    for level in reversed(LEVELS):
        authorized_at_level = authorized_pairs.filter(
            sources.ns.kind_of("right") == level
        ).toDF("user_id", level)
        reads = skew_join(reads, authorized_at_level, ["user_id", level], "left_anti")
    user_iri = sources.ns.node("user", "user_id").alias("user_iri")
    return reads.select(
        user_iri, col("table").alias("table_iri"), "statements", "last_read"
    )


def orphaned_assets(spark: SparkSession, source: SourceInput) -> DataFrame:
    """Find assets owned, created or run by an email address that matches no active account, ignoring ASCII case.

    Returns ``asset_iri, p, email`` and a ``reason``: ``inactive``, or ``unknown`` if not in the user directory.
    """
    sources = open_sources(spark, source)
    predicates = platform_ontology(sources.ns).subproperties(sources.ns.term("email"))
    predicates.remove(sources.ns.term("userEmail"))
    email_triples = (
        open_graph(spark, sources).triples(predicates).filter(col("o").contains("@"))
    )
    accounts = (
        read_users(sources)
        .select(explode("emails").alias("email"), "active")
        .groupBy(ascii_lower("email").alias("address"))
        .agg(bool_or(col("active").eqNullSafe(True)).alias("active"))
    )
    return (
        skew_join(
            email_triples.withColumn("address", ascii_lower("o")),
            accounts,
            "address",
            "left",
        )
        .filter("active IS NOT TRUE")
        .selectExpr(
            "s AS asset_iri",
            "p",
            "o AS email",
            "if(active IS NULL, 'unknown', 'inactive') AS reason",
        )
    )


def unused_grants(spark: SparkSession, source: SourceInput) -> DataFrame:
    """Find unused read grants, which are candidates for revocation.

    A grant counts as used if any user it covers has read any table in its scope, listed or not, even if
    another grant also allows that read. Returns ``securable_iri, grantee, privilege``, the ``granted_on`` level and
    the number of ``covered_users``, which is 0 for a grant that covers no users.
    """
    sources = open_sources(spark, source)
    grants = materialize(read_grants(sources).distinct()).withColumn(
        "principal", ascii_lower("grantee")
    )
    members = materialize(
        skew_join(
            user_principals(sources),
            grants.select("principal").distinct(),
            "principal",
            "left_semi",
        )
    )
    readers = (
        user_reads(sources)
        .select("user_id", *SOURCE_TABLE_KEY)
        .distinct()
        .select(
            "user_id",
            explode(array(*table_scopes(sources.ns, SOURCE_TABLE_KEY))).alias("scope"),
        )
        .distinct()
    )
    candidates = grants.selectExpr("scope AS left", "principal AS right").distinct()
    used = filter_overlapping_pairs(
        candidates,
        materialize(readers).toDF("item", "left"),
        members.selectExpr("user_id AS item", "principal AS right"),
    )
    unused = skew_join(
        grants, used.toDF("scope", "principal"), ["scope", "principal"], "left_anti"
    )
    return skew_join(
        unused, members.groupBy("principal").count(), "principal", "left"
    ).select(
        col("scope").alias("securable_iri"),
        "grantee",
        "privilege",
        sources.ns.kind_of("scope").alias("granted_on"),
        zeroifnull("count").alias("covered_users"),
    )

"""Detect access gaps, where data is copied into a table readable by users who cannot read its source.

Lineage edges are never joined to individual users. Broad groups, which can grow with the organization, are counted once
per granted combination, using user counts pre-aggregated by broad group membership. The few members of each narrow
principal are collected into a small array and used to correct that count.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    monotonically_increasing_id,
    struct,
)

from tripleweave.functions.text import ascii_lower
from tripleweave.operators.joins import grid_join, skew_join
from tripleweave.plans.access.cover import read_grants, table_scopes, user_principals
from tripleweave.plans.inputs import SourceInput
from tripleweave.plans.lineage.records import get_lineage_edges, user_reads
from tripleweave.sources import Sources, open_sources
from tripleweave.sources.schemas import LISTED_TABLE_KEY, SOURCE_TABLE_KEY
from tripleweave.storage.scratch import materialize

# A principal with more users than this is treated as broad. The threshold does not affect the result.
_NARROW_GROUP_THRESHOLD = 128

# The ``among`` column identifies the population being counted: a table id for its readers, or this value for all users.
_ALL_USERS_ID = "-1L"


def lineage_access_gaps(spark: SparkSession, source: SourceInput) -> DataFrame:
    """Count the users who can read a listed table but not a listed table directly upstream of it.

    Returns ``source_iri, target_iri`` for every such lineage edge, with the number of ``exposed_users`` and the
    number of ``exposed_readers`` among them who have actually read the target.
    """
    sources = open_sources(spark, source)
    members = materialize(user_principals(sources))
    groups = materialize(
        members.groupBy("principal")
        .count()
        .withColumn("group", monotonically_increasing_id())
    )
    users = _with_groups(skew_join(members, groups, "principal"), "user_id").withColumn(
        "broad", col("broad.group")
    )
    tables = _with_groups(_get_table_reader_groups(sources, groups), "table")

    edges = get_lineage_edges(sources)
    for side in ("src", "dst"):
        edges = skew_join(
            edges,
            tables.toDF(side, f"{side}_broad", f"{side}_narrow", f"{side}_id"),
            side,
        )
    edges = materialize(
        edges.selectExpr(
            "src",
            "dst",
            "dst_id",
            "src_broad.group AS src_broad",
            "sort_array(array_union(src_broad, dst_broad), false).group AS either_broad",
            "src_narrow",
            "array_union(src_narrow, dst_narrow) AS either_narrow",
        )
        .filter("either_broad != src_broad OR either_narrow != src_narrow")
        .withColumn("edge", monotonically_increasing_id())
    )

    readers = (
        user_reads(sources)
        .select("user_id", sources.ns.node("table", *SOURCE_TABLE_KEY).alias("dst"))
        .distinct()
    )
    readers = skew_join(
        readers, edges.selectExpr("dst", "dst_id AS among").distinct(), "dst"
    ).drop("dst")
    populations = skew_join(readers, users, "user_id").unionByName(
        users.withColumn("among", expr(_ALL_USERS_ID))
    )
    populations = materialize(populations.drop("user_id"))

    candidate_edges = edges.withColumn(
        "among", expr(f"explode(array({_ALL_USERS_ID}, dst_id))")
    )
    exposure = (
        _count_broad_group_exposure(candidate_edges, populations)
        .unionByName(_compute_narrow_corrections(candidate_edges, populations))
        .groupBy("edge")
        .agg(
            expr(f"sum(if(among = {_ALL_USERS_ID}, users, 0)) AS exposed_users"),
            expr(f"sum(if(among = {_ALL_USERS_ID}, 0, users)) AS exposed_readers"),
        )
        .filter("exposed_users > 0")
    )
    return (
        edges.selectExpr("edge", "src AS source_iri", "dst AS target_iri")
        .join(exposure, "edge")
        .drop("edge")
    )


def _get_table_reader_groups(sources: Sources, groups: DataFrame) -> DataFrame:
    """Left-join every listed ``table`` to the ``groups`` that have a direct or inherited read grant on it."""
    scopes = table_scopes(sources.ns)
    tables = (
        sources.read("info_tables", *LISTED_TABLE_KEY)
        .select(*LISTED_TABLE_KEY)
        .distinct()
    )
    grants = (
        read_grants(sources)
        .select("scope", ascii_lower("grantee").alias("principal"))
        .distinct()
    )
    scoped_tables = tables.select(
        scopes[0].alias("table"), explode(array(*scopes)).alias("scope")
    )
    return skew_join(
        scoped_tables, skew_join(grants, groups, "principal"), "scope", "left"
    )


def _with_groups(df: DataFrame, key: str) -> DataFrame:
    """Aggregate by ``key`` into ``broad`` groups (with sizes, largest first) and ``narrow`` groups; add an ``id``."""
    return materialize(
        df.groupBy(key)
        .agg(
            expr(
                f"sort_array(collect_set(if(count > {_NARROW_GROUP_THRESHOLD}, (count, group), NULL)), false) AS broad"
            ),
            expr(
                f"collect_set(if(count <= {_NARROW_GROUP_THRESHOLD}, group, NULL)) AS narrow"
            ),
        )
        .withColumn("id", monotonically_increasing_id())
    )


def _count_broad_group_exposure(
    candidate_edges: DataFrame, populations: DataFrame
) -> DataFrame:
    """Return signed partial counts for broad groups as ``edge, among, users``.

    They sum to the number of users in a broad group of either table, minus those in a broad group of the source.
    """
    audiences = candidate_edges.filter("either_broad != src_broad").selectExpr(
        "edge",
        "among",
        "stack(2, either_broad, 1L, src_broad, -1L) AS (audience, sign)",
    )
    groups = materialize(
        audiences.select("among", "audience")
        .distinct()
        .selectExpr("*", "posexplode(audience) AS (place, group)")
    )
    cohorts = materialize(
        populations.groupBy("among", "broad")
        .count()
        .withColumn("group", explode("broad"))
    )
    group_sizes = cohorts.groupBy("among", "group").agg(F.sum("count").alias("count"))

    # The largest group (often all users) contributes its full size. The others add only users not in a larger group.
    largest_groups = skew_join(
        groups.filter("place = 0"), group_sizes, ["among", "group"]
    )
    other_groups = grid_join(groups.filter("place > 0"), cohorts, ["among", "group"])
    other_groups = other_groups.filter(
        "NOT arrays_overlap(broad, slice(audience, 1, place))"
    ).drop("broad")
    counts = (
        largest_groups.unionByName(other_groups)
        .groupBy("among", "audience")
        .agg(F.sum("count").alias("users"))
    )
    return skew_join(audiences, counts, ["among", "audience"]).selectExpr(
        "edge", "among", "sign * users AS users"
    )


def _compute_narrow_corrections(
    candidate_edges: DataFrame, populations: DataFrame
) -> DataFrame:
    """Return corrections to the broad group counts as ``edge, among, users``.

    Adds users exposed only through narrow principals, and subtracts already counted users who can read the source
    through a narrow principal.
    """
    member_lists = (
        populations.withColumn("group", explode("narrow"))
        .groupBy("among", "group")
        .agg(collect_list(struct("id", "broad")).alias("members"))
    )
    principals = candidate_edges.selectExpr(
        "*", "posexplode(either_narrow) AS (place, group)"
    ).selectExpr(
        "edge",
        "among",
        "group",
        "src_broad",
        "either_broad",
        "place < size(src_narrow) AS of_source",
    )
    counted_filter = "user -> NOT arrays_overlap(user.broad, src_broad) AND arrays_overlap(user.broad, either_broad)"
    return (
        skew_join(principals, member_lists, ["among", "group"])
        .withColumn(
            "uncounted",
            expr(
                "filter(members, user -> NOT arrays_overlap(user.broad, either_broad)).id"
            ),
        )
        .withColumn(
            "counted",
            expr(f"if(of_source, filter(members, {counted_filter}).id, NULL)"),
        )
        .groupBy("edge", "among")
        .agg(
            expr("flatten(collect_list(if(of_source, NULL, uncounted))) AS reached"),
            expr("flatten(collect_list(if(of_source, uncounted, NULL))) AS covered"),
            expr("array_distinct(flatten(collect_list(counted))) AS cleared"),
        )
        .selectExpr(
            "edge",
            "among",
            "bigint(size(array_except(reached, covered)) - size(cleared)) AS users",
        )
    )

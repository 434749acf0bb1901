"""Anomaly detection for table reads, based on each user's access history.

A read has four facets: table, schema, compute and time of day. For each facet, a user's baseline is the
distribution of values in their earlier reads, smoothed towards their team's distribution, which is in
turn smoothed towards the global one. New users therefore fall back to their team's baseline. A read's
score is its surprisal in bits minus the user's mean surprisal, so accounts with consistently varied
access are not flagged for that alone.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    expr,
    lit,
    log2,
    min_by,
    size,
    struct,
    when,
    zeroifnull,
)

from tripleweave.functions.text import timestamp_ntz_literal
from tripleweave.operators.joins import skew_join
from tripleweave.plans.inputs import SourceInput
from tripleweave.plans.lineage.records import user_reads
from tripleweave.plans.mappings.definitions import STATEMENT_COMPUTE
from tripleweave.sources import open_sources
from tripleweave.sources.schemas import SOURCE_TABLE_KEY, STATEMENT_KEY
from tripleweave.sources.users import read_users
from tripleweave.storage.scratch import Saved, materialize

# The SQL expressions that identify each facet's value. Time of day is bucketed into three-hour intervals.
FACETS = {
    "table": ", ".join(SOURCE_TABLE_KEY),
    "schema": ", ".join(SOURCE_TABLE_KEY[:2]),
    "compute": "compute_iri",
    "hour": "hour(read_time) DIV 3",
}

# Smoothing weights, as pseudo-counts of reads: the team prior for a user, and the global prior for a team.
TEAM_WEIGHT, CROWD_WEIGHT = 10.0, 20.0

# Minimum excess surprisal for a facet to be reported as a reason: 4 bits is 16 times rarer than usual.
REASON_BITS = 4.0

_USER_FACET_KEYS = ["user_id", "facet", "value"]


def unusual_table_access(
    spark: SparkSession,
    source: SourceInput,
    cutoff: str = "2026-03-15 00:00:00",
    threshold_bits: float = 10.0,
) -> DataFrame:
    """Fit a baseline for each user on reads before ``cutoff`` and flag later reads that deviate from it.

    Returns every later read: ``user_iri, query_iri, table_iri, compute_iri, read_time``, ``surprise`` (excess
    surprisal in bits), ``reasons`` (the anomalous facets), ``account`` (the directory status: ``active``,
    ``inactive`` or ``unknown``) and ``flagged``. A read is flagged if it has an anomalous facet and its score
    reaches ``threshold_bits``: by default, if it is about 1,000 times less likely than the user's earlier reads.
    Later reads are scored independently of each other, so a large incident cannot mask itself.
    """
    sources = open_sources(spark, source)
    sources.require({"query_history": STATEMENT_COMPUTE.inputs})
    users = read_users(sources).withColumnRenamed("id", "user_id")
    reads = Saved(
        user_reads(sources, "compute")
        .groupBy(
            "user_id",
            *STATEMENT_KEY,
            *SOURCE_TABLE_KEY,
            STATEMENT_COMPUTE.column(sources.ns).alias("compute_iri"),
        )
        .agg(F.min("event_time").alias("read_time"))
        .withColumn("is_early", col("read_time") < timestamp_ntz_literal(cutoff)),
        early=count_if("is_early"),
    )
    stack_args = ", ".join(
        f"'{facet}', xxhash64({value_exprs})" for facet, value_exprs in FACETS.items()
    )
    facets = reads.rows.selectExpr(
        "*", f"stack({len(FACETS)}, {stack_args}) AS (facet, value)"
    )
    facet_scores = _compute_excess_surprisal(
        facets, _assign_teams(users), reads.metrics["early"]
    )

    scored = (
        skew_join(facets.filter("NOT is_early"), facet_scores, _USER_FACET_KEYS)
        .groupBy(*reads.rows.columns)
        .agg(
            *(
                expr(f"sum(if(facet = '{facet}', surprise, 0)) AS {facet}_bits")
                for facet in FACETS
            )
        )
        .withColumn("surprise", expr(" + ".join(f"{facet}_bits" for facet in FACETS)))
    )
    reasons = array_compact(
        array(*(when(col(f"{facet}_bits") >= REASON_BITS, facet) for facet in FACETS))
    )
    accounts = users.groupBy("user_id").agg(
        expr("if(bool_or(active), 'active', 'inactive') AS account")
    )
    return skew_join(scored, accounts, "user_id", "left").select(
        sources.ns.node("user", "user_id").alias("user_iri"),
        sources.ns.node("query", *STATEMENT_KEY).alias("query_iri"),
        sources.ns.node("table", *SOURCE_TABLE_KEY).alias("table_iri"),
        "compute_iri",
        "read_time",
        "surprise",
        reasons.alias("reasons"),
        coalesce("account", lit("unknown")).alias("account"),
        ((col("surprise") >= threshold_bits) & (size(reasons) > 0)).alias("flagged"),
    )


def _assign_teams(users: DataFrame) -> DataFrame:
    """Assign each user a ``team``: their smallest group with at least two members."""
    members = users.select("user_id", explode("groups").alias("team")).distinct()
    with_team_size = skew_join(
        members, members.groupBy("team").count().filter("count > 1"), "team"
    )
    return with_team_size.groupBy("user_id").agg(
        min_by("team", struct("count", "team")).alias("team")
    )


def _compute_excess_surprisal(
    facets: DataFrame, teams: DataFrame, num_train_reads: int
) -> DataFrame:
    """Compute ``surprise``, the surprisal minus the user's mean, for each observed ``user_id, facet, value``."""
    user_counts = facets.groupBy(*_USER_FACET_KEYS).agg(
        count_if("is_early").alias("user_count")
    )
    user_counts = with_totals = materialize(
        skew_join(user_counts, teams, "user_id", "left").fillna("", "team")
    )
    for name, keys in (
        ("crowd_count", ["facet", "value"]),
        ("team_count", ["team", "facet", "value"]),
        ("team_reads", ["team", "facet"]),
        ("user_reads", ["user_id", "facet"]),
    ):
        with_totals = skew_join(
            with_totals,
            user_counts.groupBy(*keys).agg(F.sum("user_count").alias(name)),
            keys,
        )

    def surprisal(num_excluded: int) -> Column:
        """Return a value's surprisal in bits; pass 1 for the leave-one-out estimate of a training read."""
        probability = (col("crowd_count") - num_excluded + 1) / (
            num_train_reads - num_excluded + 2
        )
        for level, weight in (("team", CROWD_WEIGHT), ("user", TEAM_WEIGHT)):
            value_count = col(f"{level}_count") - num_excluded
            total = col(f"{level}_reads") - num_excluded
            probability = (value_count + weight * probability) / (total + weight)
        return -log2(probability)

    scored = Saved(
        with_totals.select(
            *_USER_FACET_KEYS,
            "user_reads",
            surprisal(0).alias("bits"),
            (col("user_count") * surprisal(1)).alias("spent"),
        ),
        **{
            facet: expr(
                f"sum(if(facet = '{facet}', spent, 0)) / {num_train_reads or 1}"
            )
            for facet in FACETS
        },
    )
    global_means = create_map(
        *(
            lit(item)
            for facet in FACETS
            for item in (facet, scored.metrics[facet] or 0.0)
        )
    )
    user_mean = (
        zeroifnull(F.sum("spent")) + TEAM_WEIGHT * global_means[col("facet")]
    ) / (F.max("user_reads") + TEAM_WEIGHT)
    baselines = scored.rows.groupBy("user_id", "facet").agg(user_mean.alias("usual"))
    return skew_join(scored.rows, baselines, ["user_id", "facet"]).selectExpr(
        *_USER_FACET_KEYS, "bits - usual AS surprise"
    )

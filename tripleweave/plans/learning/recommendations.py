"""Table recommendations based on read history.

A user is modelled as choosing a schema by preference, and then a table in it by popularity:

    P(table | user) = P(schema | user) * P(table | schema)

P(schema | user) is the fraction of the user's tables read in that schema, smoothed towards the global
distribution by a prior whose strength is fitted to the data. There are no pairwise comparisons of users
or tables, so the cost of a very active account or a very popular table is linear in its row count.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    desc,
    explode,
    expr,
    lit,
    log,
    when,
    zeroifnull,
)

from tripleweave.functions.text import timestamp_ntz_literal
from tripleweave.operators.joins import skew_join
from tripleweave.operators.ranking import rank_per_key, top_per_key
from tripleweave.plans.inputs import SourceInput
from tripleweave.plans.learning.report import report_quality_metrics
from tripleweave.plans.lineage.records import user_reads
from tripleweave.sources import open_sources
from tripleweave.sources.schemas import SOURCE_TABLE_KEY
from tripleweave.storage.scratch import Saved, materialize

# Search grid for the prior strength, as pseudo-counts of tables read.
PRIOR_STRENGTHS = (0.25, 0.5, 1.0, 2.0, 4.0, 8.0, 16.0, 32.0, 64.0)

# Tables are ranked per schema and globally; this is the group key (``shelf``) of the global ranking.
_ALL_TABLES = ""
_PAGE_SIZE = 8
_PAIR = ["user_iri", "table_iri"]


class SchemaTasteModel:
    """Schema preference recommender, fitted to distinct ``user_iri, table_iri, schema_iri`` rows."""

    def __init__(self, reads: DataFrame):
        self._reads = reads
        group_reads = reads.select(
            *_PAIR, explode(array("schema_iri", lit(_ALL_TABLES))).alias("shelf")
        )
        popularity = group_reads.groupBy("shelf", "table_iri").agg(
            F.count("*").alias("readers")
        )
        self._shelves = rank_per_key(
            popularity, "shelf", [desc("readers"), "table_iri"]
        )

        counts = group_reads.groupBy("user_iri", "shelf").agg(
            F.count("*").alias("read_here")
        )
        counts = skew_join(
            counts,
            reads.groupBy("user_iri").agg(F.count("*").alias("read_anywhere")),
            "user_iri",
        )
        counts = skew_join(
            counts,
            group_reads.groupBy("shelf").agg(F.count("*").alias("shelf_reads")),
            "shelf",
        )
        saved_counts = Saved(
            counts, reads=F.sum(when(col("shelf") == _ALL_TABLES, col("read_here")))
        )
        self._visits = saved_counts.rows
        self._all_reads = saved_counts.metrics["reads"] or 1
        self.prior_strength = self._fit_prior()

    def candidates(self, count: int) -> DataFrame:
        """Return unread tables with ``score`` and ``readers``, including each user's top ``count`` by either metric.

        Both metrics decrease down each popularity ranking, so a user only needs the top N tables, where N is the
        number they have read in that group plus ``count``. The global ranking covers schemas they have never read.
        """
        pages = expr(
            f"explode(sequence(0, (read_here + {count - 1}) DIV {_PAGE_SIZE}))"
        )
        tables = self._shelves.withColumn("page", expr(f"(place - 1) DIV {_PAGE_SIZE}"))
        user_schema_reads = when(
            col("shelf") != _ALL_TABLES, col("read_here")
        ).otherwise(0)
        preference = self._taste(
            user_schema_reads, col("read_anywhere"), self.prior_strength
        )
        score = preference * col("readers") / col("shelf_reads")
        scored = (
            skew_join(self._visits.withColumn("page", pages), tables, ["shelf", "page"])
            .groupBy(*_PAIR)
            .agg(F.max(score).alias("score"), F.max("readers").alias("readers"))
        )
        return skew_join(scored, self._reads.select(*_PAIR), _PAIR, "left_anti")

    def _taste(
        self, user_schema_reads: Column, user_total_reads: Column, strength: float
    ) -> Column:
        return (user_schema_reads + strength * col("shelf_reads") / self._all_reads) / (
            user_total_reads + strength
        )

    def _fit_prior(self) -> float:
        """Select the prior strength that maximizes the leave-one-out log-likelihood of the reads."""
        user_schema_reads = col("read_here")
        user_total_reads = col("read_anywhere")
        log_likelihoods = [
            F.sum(
                user_schema_reads
                * log(
                    self._taste(user_schema_reads - 1, user_total_reads - 1, strength)
                )
            )
            for strength in PRIOR_STRENGTHS
        ]
        scores = (
            self._visits.filter(col("shelf") != _ALL_TABLES)
            .agg(*map(zeroifnull, log_likelihoods))
            .first()
        )
        return max(zip(scores, PRIOR_STRENGTHS))[1]


def recommend_tables(
    spark: SparkSession,
    source: SourceInput,
    output: str | None = None,
    cutoff: str = "2026-03-15 00:00:00",
    count: int = 10,
) -> DataFrame:
    """Recommend to each user ``count`` tables that only other users had read before ``cutoff``.

    Returns ``user_iri, place, table_iri, score``. The ``recommendation_quality`` table reports how many
    users later read a recommended table, for both the model and a popularity baseline.
    """
    sources = open_sources(spark, source)
    is_before_cutoff = col("event_time") < timestamp_ntz_literal(cutoff)
    reads = materialize(
        user_reads(sources)
        .groupBy("user_id", *SOURCE_TABLE_KEY)
        .agg(bool_or(is_before_cutoff).alias("read_early"))
        .select(
            sources.ns.node("user", "user_id").alias("user_iri"),
            sources.ns.node("table", *SOURCE_TABLE_KEY).alias("table_iri"),
            sources.ns.node("schema", *SOURCE_TABLE_KEY[:2]).alias("schema_iri"),
            "read_early",
        )
    )
    candidates = SchemaTasteModel(reads.filter("read_early")).candidates(count)
    by_method = candidates.selectExpr(
        *_PAIR,
        "stack(2, 'model', score, 'popularity', double(readers)) AS (method, score)",
    )
    top_tables = materialize(
        top_per_key(
            by_method, ["user_iri", "method"], [desc("score"), "table_iri"], count
        )
    )

    hits = skew_join(top_tables, reads, _PAIR, "left_semi").agg(
        expr("count(DISTINCT if(method = 'model', user_iri, NULL)) AS model_hits"),
        expr(
            "count(DISTINCT if(method = 'popularity', user_iri, NULL)) AS popularity_hits"
        ),
    )
    report_quality_metrics(hits, "recommendation_quality", output)
    return top_tables.filter("method = 'model'").select(
        "user_iri", "place", "table_iri", "score"
    )

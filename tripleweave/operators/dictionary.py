"""Dictionary encoding of RDF terms, representing each triple as three integer IDs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnull,
    monotonically_increasing_id,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tripleweave.operators.joins import skew_join
from tripleweave.operators.mapping import TRIPLE_COLUMNS
from tripleweave.storage.scratch import Saved, materialize


def build_term_dictionary(triples: DataFrame) -> DataFrame:
    """Build a dictionary with one row per term: ``term, is_iri, term_id, uses, is_predicate``.

    IDs are term hashes, so triples can be encoded without a shuffle. The rare terms whose hashes collide get
    smaller, non-deterministic IDs instead. Materialize the result before using it.
    """
    occurrences = triples.selectExpr(
        "stack(3, s, true, false, p, true, true, o, o_is_iri, false) AS (term, is_iri, is_predicate)"
    )
    aggregations = count("*").alias("uses"), bool_or("is_predicate").alias(
        "is_predicate"
    )
    terms = materialize(occurrences.groupBy("term", "is_iri").agg(*aggregations))
    terms = terms.withColumn("term_id", _hashed_id(col("term"), col("is_iri")))
    collisions = Saved(terms.groupBy("term_id").count().filter("count > 1"))
    term_id = when(isnull("count"), col("term_id")).otherwise(
        monotonically_increasing_id()
    )
    return terms.join(collisions.broadcast_if_small(), "term_id", "left").select(
        "term", "is_iri", term_id.alias("term_id"), "uses", "is_predicate"
    )


def encode_triples(triples: DataFrame, terms: DataFrame) -> DataFrame:
    """Encode triples as ``s_id, p_id, o_id`` using a materialized dictionary that contains all their terms.

    Only terms whose ID differs from their hash require a lookup.
    """
    id_overrides = Saved(
        terms.filter(col("term_id") != _hashed_id(col("term"), col("is_iri")))
    )
    encoded = (
        triples.select(*TRIPLE_COLUMNS)
        .dropna()
        .selectExpr("*", "true AS s_is_iri", "true AS p_is_iri")
    )
    for position in "spo":
        join_keys = [position, f"{position}_is_iri"]
        id_col = f"{position}_id"
        id_lookup = (
            id_overrides.broadcast_if_small()
            .select("term", "is_iri", "term_id")
            .toDF(*join_keys, id_col)
        )
        encoded = skew_join(encoded, id_lookup, join_keys, "left")
        encoded = encoded.withColumn(
            id_col, coalesce(id_col, _hashed_id(*map(col, join_keys)))
        )
    return encoded.select("s_id", "p_id", "o_id")


def decode_triples(encoded: DataFrame, terms: DataFrame) -> DataFrame:
    """Decode ``s_id, p_id, o_id`` into triples using the term dictionary."""
    objects = terms.selectExpr("term_id AS o_id", "term AS o", "is_iri AS o_is_iri")
    decoded = skew_join(encoded, objects, "o_id")
    decoded = skew_join(
        decoded, terms.selectExpr("term_id AS s_id", "term AS s"), "s_id"
    )
    predicates = materialize(
        terms.filter("is_predicate").selectExpr("term_id AS p_id", "term AS p")
    )
    return skew_join(decoded, predicates, "p_id").select(*TRIPLE_COLUMNS)


def _hashed_id(term: Column, is_iri: Column) -> Column:
    """Hash a term to a positive ID above the range used by ``monotonically_increasing_id``."""
    return shiftrightunsigned(xxhash64(term, is_iri), 2) + 2**62

from pyspark.sql.functions import length

from tests.support import assert_same_rows, configured, physical_plan, triple_table
from tripleweave.operators import dictionary
from tripleweave.operators.patterns import Literal
from tripleweave.storage.scratch import materialize

TRIPLES = [
    ("a", "p", "b"),
    ("b", "q", Literal("b")),
    ("longer", "p", Literal("")),
    ("p", "p", "a"),
]


def test_triples_are_encoded_without_a_shuffle(spark):
    triples_df = triple_table(spark, TRIPLES)
    terms_df = materialize(dictionary.build_term_dictionary(triples_df))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "hashpartitioning" not in physical_plan(
            dictionary.encode_triples(triples_df, terms_df)
        )


def test_term_ids_are_unique_despite_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(
        dictionary, "_hashed_id", lambda term, is_iri: length(term) + 2**62
    )
    triples_df = triple_table(spark, TRIPLES)
    terms_df = materialize(dictionary.build_term_dictionary(triples_df))
    assert terms_df.select("term_id").distinct().count() == terms_df.count() == 7
    assert_same_rows(
        dictionary.decode_triples(
            dictionary.encode_triples(triples_df, terms_df), terms_df
        ),
        triples_df,
    )

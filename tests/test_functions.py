from datetime import UTC, date, datetime
from decimal import Decimal
from urllib.parse import unquote_plus

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, expr, lit

from tests.support import BASE_IRI
from tripleweave.functions.iri import DEFAULT_NS, Namespace, encode_segments
from tripleweave.functions.text import ascii_lower, literal_text, sql_string
from tripleweave.operators.frames import constant_table


def evaluate(spark, column):
    return spark.range(1).select(column).first()[0]


@pytest.mark.parametrize(
    ("name", "encoded"),
    [
        ("a b", "a+b"),
        ("a+b", "a%2Bb"),
        ("a/b", "a%2Fb"),
        ("50%#", "50%25%23"),
        ("a~b", "a%7Eb"),
        ("a*._-", "a*._-"),
        ("é📦", "%C3%A9%F0%9F%93%A6"),
        ("", ""),
    ],
)
def test_names_are_form_encoded(spark, name, encoded):
    assert evaluate(spark, encode_segments(lit(name))) == encoded


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.tuples(st.text(), st.text()), min_size=1, max_size=50))
def test_path_encoding_round_trips(spark, names):
    encoded_df = constant_table(spark, names, "a string, b string").select(
        "a", "b", encode_segments("a", "b")
    )
    for a, b, path in encoded_df.collect():
        assert [unquote_plus(segment) for segment in path.split("/")] == [a, b]


@pytest.mark.parametrize(
    ("kind", "keys", "iri"),
    [
        ("region", ["aws", "north 1"], "region/aws/north 1"),
        ("metastore", ["m 1"], BASE_IRI + "metastore/m 1"),
        ("catalog", ["c 1"], BASE_IRI + "catalog/c+1"),
        ("schema", ["c", "s/1"], BASE_IRI + "schema/c/s%2F1"),
        ("table", ["c", "s", "t#"], BASE_IRI + "table/c/s/t%23"),
        ("column", ["c", "s", "t", "x y"], BASE_IRI + "column/c/s/t/x+y"),
        ("volume", ["c", "s", "v?"], BASE_IRI + "volume/c/s/v%3F"),
        ("function", ["c", "s", "f&"], BASE_IRI + "function/c/s/f%26"),
        ("workspace", [12], BASE_IRI + "workspace/12"),
        ("user", ["u"], BASE_IRI + "user/u"),
        ("warehouse", ["w", "h"], BASE_IRI + "warehouse/w/h"),
        ("cluster", ["w", "c"], BASE_IRI + "cluster/w/c"),
        ("query", ["w", "q"], BASE_IRI + "query/w/q"),
        ("notebook", ["w", "a/b c"], BASE_IRI + "notebook/w/a/b c"),
        ("pipeline", ["w", "f"], BASE_IRI + "pipeline/w/f"),
        ("job", ["w", "j"], BASE_IRI + "job/w/j"),
        ("task", ["w", "j", "<t>"], BASE_IRI + "task/w/j/<t>"),
    ],
)
def test_builds_iri_for_every_node_kind(spark, kind, keys, iri):
    node_iri = DEFAULT_NS.node(kind, *map(lit, keys))
    null_key_iri = DEFAULT_NS.node(kind, lit(None).cast("string"), *map(lit, keys[1:]))
    assert evaluate(
        spark, array(node_iri, DEFAULT_NS.kind_of(node_iri), null_key_iri)
    ) == [iri, kind, None]


def test_rejects_unknown_kind_and_wrong_key_count():
    with pytest.raises(ValueError, match="unknown kind"):
        DEFAULT_NS.node("dashboard", "id")
    with pytest.raises(ValueError, match=r"identified by \(catalog, schema\)"):
        DEFAULT_NS.node("schema", "name")


def test_namespace_supports_special_characters(spark):
    ns = Namespace("urn:100%s's:")
    assert evaluate(spark, ns.node("user", lit("u"))) == "urn:100%s's:user/u"
    assert (ns.term("name"), ns.term(BASE_IRI + "name")) == (
        "urn:100%s's:name",
        BASE_IRI + "name",
    )


@pytest.mark.parametrize(
    ("data_type", "value", "text"),
    [
        ("bigint", 10**15, "1000000000000000"),
        ("boolean", False, "false"),
        ("decimal(5, 2)", Decimal("1.50"), "1.50"),
        ("date", date(2026, 1, 31), "2026-01-31"),
        ("timestamp_ntz", datetime(2026, 3, 8, 2, 30), "2026-03-08T02:30:00.000000Z"),
        (
            "timestamp_ntz",
            datetime(2026, 1, 31, 8, 5, 0, 120000),
            "2026-01-31T08:05:00.120000Z",
        ),
        (
            "timestamp",
            datetime(2026, 11, 1, 9, 30, 0, 1, UTC),
            "2026-11-01T09:30:00.000001Z",
        ),
        ("binary", b"\x00\xff", "00FF"),
        ("array<int>", [1, 2], "[1,2]"),
        ("timestamp_ntz", None, None),
    ],
)
def test_literal_text(spark, data_type, value, text):
    df = constant_table(spark, [(value,)], f"value {data_type}")
    assert df.select(literal_text(df.value, df.schema[0].dataType)).first()[0] == text


def test_only_ascii_letters_are_lowercased(spark):
    assert (
        evaluate(spark, ascii_lower(lit("AbÉ\N{KELVIN SIGN}"))) == "abÉ\N{KELVIN SIGN}"
    )


def test_sql_string_escaping_round_trips(spark):
    text = "it's a \\ and a \\' and a \n"
    assert evaluate(spark, expr(sql_string(text))) == text

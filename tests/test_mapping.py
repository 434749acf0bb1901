from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from tests.platforms import write_sources
from tests.support import BASE_IRI, assert_same_rows, to_multiset, physical_plan, triple
from tripleweave.functions.iri import Namespace
from tripleweave.operators.frames import constant_table
from tripleweave.operators.graph import MappedGraph
from tripleweave.operators.mapping import Mapping, map_rows
from tripleweave.operators.patterns import A, Literal
from tripleweave.operators.terms import (
    Constant,
    Each,
    FirstOf,
    Link,
    Node,
    OnlyIf,
    Template,
    Value,
)
from tripleweave.plans.inputs import open_graph
from tripleweave.plans.mappings.definitions import (
    QUERY_HISTORY,
    READ_PREDICATES,
    WRITE_PREDICATES,
)
from tripleweave.plans.mappings.jobs import (
    map_columns,
    map_custom_columns,
    map_query_lineage,
    map_tables,
)
from tripleweave.sources import Sources

THING = Template("thing/", "id")


def mapped(spark, rows, schema, **mapping_kwargs):
    return map_rows(
        constant_table(spark, rows, schema),
        [Mapping("things", "things", THING, **mapping_kwargs)],
    )


def test_maps_table_row_to_triples(spark, tmp_path):
    row = {
        "table_catalog": "sales eu",
        "table_schema": "raw",
        "table_name": "a/b",
        "table_type": "VIEW",
    }
    subject = "table/sales+eu/raw/a%2Fb"
    assert_same_rows(
        map_tables(spark, write_sources(tmp_path, info_tables=[row])),
        [
            triple(subject, A, "Table"),
            triple(subject, "tableName", Literal("a/b")),
            triple(subject, "tableType", Literal("VIEW")),
            triple(subject, "tableInSchema", "schema/sales+eu/raw"),
        ],
    )


def test_nulls_drop_only_dependent_triples(spark):
    rows = [(1, "", 7), (2, None, 8), (None, "x", 9)]
    properties = [("name", Value("name")), ("size", Value("size"))]
    assert_same_rows(
        mapped(spark, rows, "id int, name string, size bigint", properties=properties),
        [
            triple("thing/1", "name", Literal("")),
            triple("thing/1", "size", Literal("7")),
            triple("thing/2", "size", Literal("8")),
        ],
    )


def test_array_yields_one_triple_per_element_and_preserves_other_triples(spark):
    rows = [(1, [5, 5, None]), (2, []), (3, None)]
    triples = mapped(
        spark,
        rows,
        "id int, tags array<int>",
        rdf_class="Thing",
        properties=[("tag", Each("tags"))],
    )
    type_triples = [triple(f"thing/{thing_id}", A, "Thing") for thing_id in (1, 2, 3)]
    assert_same_rows(
        triples, type_triples + 2 * [triple("thing/1", "tag", Literal("5"))]
    )


def test_maps_conditional_fallback_and_link_objects(spark):
    properties = [
        ("owner", FirstOf(Node("user", "user"), Link("url"))),
        ("urn:flag", OnlyIf(col("id") > 2, Constant("Late"))),
    ]
    rows = [(1, "u", "urn:a"), (2, None, "urn:b"), (3, None, None), (4, "v", None)]
    assert_same_rows(
        mapped(
            spark,
            rows,
            "id int, user string, url string",
            properties=properties,
            where=col("id") < 4,
        ),
        [
            triple("thing/1", "owner", "user/u"),
            triple("thing/2", "owner", "urn:b"),
            triple("thing/3", "urn:flag", "Late"),
        ],
    )


def test_rejects_invalid_mapping_definitions():
    with pytest.raises(ValueError, match="single IRI"):
        Mapping("things", "things", Value("id"))
    with pytest.raises(ValueError, match="to be keyed"):
        Mapping(
            "things", "things", THING, properties=[("tag", Each("tags"))], keyed=True
        )
    with pytest.raises(ValueError, match="all links or all literals"):
        FirstOf(THING, Value("id"))


def test_dataframe_mapping_is_registered_as_view_and_included_in_graph(spark, empty):
    custom_mapping = Mapping("own_things", spark.range(2), THING, rdf_class="Thing")
    expected = [triple("thing/0", A, "Thing"), triple("thing/1", A, "Thing")]
    assert_same_rows(map_custom_columns(spark, empty, custom_mapping), expected)
    assert_same_rows(spark.sql("SELECT * FROM own_things"), expected)
    assert_same_rows(
        open_graph(spark, empty, include=[custom_mapping]).rows(), expected
    )


def test_rdf_class_can_be_derived_from_row(spark):
    custom_mapping = Mapping(
        "things", spark.range(2), THING, properties=[(A, Template("Kind", "id"))]
    )
    assert_same_rows(
        MappedGraph(Sources(spark), [custom_mapping]).rows(classes=["Kind1"]),
        [triple("thing/1", A, "Kind1")],
    )


def test_counts_duplicate_triples_across_overlapping_keyed_mappings(spark, awkward):
    graph = MappedGraph(
        Sources.from_folder(spark, awkward),
        [QUERY_HISTORY, replace(QUERY_HISTORY, name="again")],
    )
    assert_same_rows(
        graph.counted(),
        [(*row, count) for row, count in to_multiset(graph.rows()).items()],
    )


def test_custom_namespace_changes_only_iri_prefix(spark, small):
    custom_ns_rows = (
        open_graph(spark, Sources.from_folder(spark, small, ns=Namespace("urn:x:")))
        .rows()
        .collect()
    )
    normalized = Counter(
        tuple(str(value).replace("urn:x:", BASE_IRI) for value in row)
        for row in custom_ns_rows
    )
    assert normalized == Counter(
        tuple(map(str, row)) for row in open_graph(spark, small).rows().collect()
    )
    assert not any(
        row.s.startswith(BASE_IRI) or row.p.startswith(BASE_IRI)
        for row in custom_ns_rows
    )


def test_same_source_mappings_share_one_scan_without_shuffle_or_python_udf(
    spark, small
):
    plan = physical_plan(
        open_graph(spark, small).rows(READ_PREDICATES + WRITE_PREDICATES)
    )
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_full_graph_scans_each_source_once_and_shuffles_only_flow_log(spark, small):
    plan = physical_plan(open_graph(spark, small).rows())
    assert (plan.count("FileScan"), plan.count("Exchange")) == (12, 1)


def test_filter_for_rows_without_triples_is_pushed_down(spark, small, capsys):
    sources = Sources.from_folder(spark, small)
    sources["query_history"].filter(~QUERY_HISTORY.yields_triples(sources.ns)).explain(
        "formatted"
    )
    assert (
        "PushedFilters: [Or(IsNull(workspace_id),IsNull(statement_id))]"
        in capsys.readouterr().out
    )


def test_scans_use_filter_pushdown_and_nested_column_pruning(spark, small, capsys):
    map_query_lineage(spark, small).explain("formatted")
    map_columns(spark, small).explain("formatted")
    open_graph(spark, small).rows(["executedBy"]).explain("formatted")
    scan_lines = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(("ReadSchema", "PushedFilters"))
    ]
    assert "IsNotNull(entity_metadata.sql_query_id)" in scan_lines[0]
    for unused_column in (
        "notebook_id",
        "event_time",
        "grants",
        "statement_text",
        "compute",
    ):
        assert unused_column not in " ".join(scan_lines)

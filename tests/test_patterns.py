import re

import pytest

from tests.support import (
    BASE_IRI,
    assert_same_rows,
    physical_plan,
    triple,
    triple_table,
)
from tripleweave.operators.graph import TripleTable
from tripleweave.operators.patterns import (
    ANY,
    A,
    Inverse,
    Iri,
    Literal,
    exists,
    follow_path,
    lookup,
    match,
    optional,
)
from tripleweave.plans.build.graph import build_graph, build_graph_distinct
from tripleweave.plans.inputs import open_graph

PEOPLE = [
    ("ann", A, "Person"),
    ("bo", A, "Person"),
    ("cy", A, "Person"),
    ("ann", "knows", "bo"),
    ("ann", "likes", "bo"),
    ("bo", "knows", "bo"),
    ("bo", "name", Literal("Bo")),
    ("cy", "knows", Literal(BASE_IRI + "bo")),
]


@pytest.fixture(params=["with repeats", "as a set"])
def people(spark, request):
    if request.param == "as a set":
        return TripleTable(triple_table(spark, PEOPLE), is_set=True)
    return triple_table(spark, 2 * PEOPLE)


def test_literal_does_not_match_iri_with_same_text(people):
    assert_same_rows(
        match(people, ("?who", "knows", "bo")),
        [(BASE_IRI + "ann",), (BASE_IRI + "bo",)],
    )
    assert_same_rows(
        match(people, ("?who", "knows", Literal(BASE_IRI + "bo"))), [(BASE_IRI + "cy",)]
    )
    subject_join_df = match(
        people, ("?who", "knows", "?friend"), ("?friend", "name", ANY)
    )
    assert_same_rows(
        subject_join_df.select("who"), [(BASE_IRI + "ann",), (BASE_IRI + "bo",)]
    )
    object_join_df = match(
        people, ("cy", "knows", "?friend"), ("?who", "knows", "?friend")
    )
    assert_same_rows(
        object_join_df.select("who", "friend_is_iri"), [(BASE_IRI + "cy", False)]
    )


def test_repeated_variables_alternatives_and_variable_predicates(people):
    assert_same_rows(match(people, ("?who", "knows", "?who")), [(BASE_IRI + "bo",)])
    assert_same_rows(
        match(people, ("ann", ("knows", "likes"), "?whom")), [(BASE_IRI + "bo", True)]
    )
    assert_same_rows(
        match(people, ("ann", "?how", "bo")),
        [(BASE_IRI + "knows",), (BASE_IRI + "likes",)],
    )


def test_rejects_disconnected_patterns(people):
    with pytest.raises(ValueError, match="no variable connects"):
        match(people, ("?a", A, "Person"), ("?b", A, "Person"))


def test_optional_patterns_can_be_chained(people):
    bindings_df = optional(
        match(people, ("?who", A, "Person")), people, ("?who", "knows", "?friend")
    )
    bindings_df = optional(bindings_df, people, ("?friend", "name", "?name"))
    assert_same_rows(
        bindings_df.select("who", "name"),
        [(BASE_IRI + "ann", "Bo"), (BASE_IRI + "bo", "Bo"), (BASE_IRI + "cy", None)],
    )


def test_exists_and_not_exists(people):
    people_df = match(people, ("?who", A, "Person"))
    assert_same_rows(
        exists(people_df, people, ("?other", "knows", "?who")), [(BASE_IRI + "bo",)]
    )
    assert_same_rows(
        exists(people_df, people, (ANY, "knows", "?who"), negate=True),
        [(BASE_IRI + "ann",), (BASE_IRI + "cy",)],
    )


def test_lookup_returns_triple_for_each_matching_pattern(people):
    matches_df = lookup(
        people,
        {1: ("?s", "likes", "?o"), 2: ("ann", "?p", "bo"), 3: ("nobody", "?p", "?o")},
    )
    likes = triple("ann", "likes", "bo")
    knows = triple("ann", "knows", "bo")
    assert_same_rows(matches_df, [(1, *likes), (2, *likes), (2, *knows)])


def test_paths_are_counted_per_sequence_of_triples(people):
    assert_same_rows(
        follow_path(people, [("knows", "likes"), "name"]),
        [(BASE_IRI + "ann", "Bo", 2), (BASE_IRI + "bo", "Bo", 1)],
    )
    assert_same_rows(
        follow_path(people, [Inverse("name"), Inverse("knows"), A]),
        [("Bo", BASE_IRI + "Person", 2)],
    )


def test_self_join_on_hub_node_is_salted_and_returns_all_paths(spark):
    edges = [(f"reader{i}", "reads", "hub") for i in range(300)]
    edges += [("reader0", "reads", "rare"), ("reader1", "reads", "rare")]
    paths_df = follow_path(triple_table(spark, edges), ["reads", Inverse("reads")])
    assert re.search(
        r"hashpartitioning\(via#\d+, via_is_iri#\d+, _row#\d+L, _column#",
        physical_plan(paths_df),
    )
    assert_same_rows(paths_df.groupBy("paths").count(), [(1, 300 * 300 - 4), (2, 4)])


def test_mapped_graph_handles_relative_iris_and_unknown_predicates(spark, awkward):
    graph = open_graph(spark, awkward)
    edge = graph.rows(["metastoreRegion"]).first()
    assert (edge.s,) in map(
        tuple, match(graph, ("?metastore", "metastoreRegion", Iri(edge.o))).collect()
    )
    assert match(graph, ("?s", "noSuchPredicate", "?o")).isEmpty()


@pytest.fixture(scope="module")
def stored_graphs(spark, awkward):
    return build_graph(spark, awkward), TripleTable(
        build_graph_distinct(spark, awkward), is_set=True
    )

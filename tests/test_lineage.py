"""Tests for tracing parameters and for lineage jobs that cannot be verified with a single SQL query."""

from collections import Counter
from datetime import datetime

import pytest

from tests.brute_force import (
    group_nodes_by_label,
    shortest_hop_counts,
    modularity,
    page_rank,
    build_adjacency,
)
from tests.platforms import lineage_row, table_row, write_sources
from tests.support import BASE_IRI, assert_same_rows, sql_relation, sql_rows
from tripleweave.operators.frames import constant_table
from tripleweave.plans.inputs import open_graph
from tripleweave.plans.lineage.structure import (
    approx_downstream_reach,
    detect_lineage_communities,
    compute_table_importance,
)
from tripleweave.plans.lineage.tracing import (
    find_lineage_shortest_paths,
    trace_in_time_order,
    trace_lineage,
)


def table_edges(folder):
    return [row[:2] for row in sql_rows(folder, "table_dependencies")]


@pytest.mark.parametrize(
    ("direction", "max_hops"),
    [("downstream", None), ("downstream", 2), ("upstream", 3), ("upstream", 0)],
)
def test_trace_lineage_from_arbitrary_nodes_in_either_direction(
    spark, awkward, direction, max_hops
):
    edges = sql_rows(awkward, "data_flow")
    successors = build_adjacency(edges)
    read_only_query = min(
        node for node in successors if "/query/" in node and not successors[node]
    )
    starts = {*sorted(successors)[::25], read_only_query, BASE_IRI + "table/unknown"}
    adjacency = (
        successors
        if direction == "downstream"
        else build_adjacency(edge[::-1] for edge in edges)
    )
    expected = [
        (start, *node_hops)
        for start in starts
        for node_hops in shortest_hop_counts(adjacency, [start]).items()
    ]

    starts_df = constant_table(spark, 2 * [(start,) for start in starts], "iri string")
    assert_same_rows(
        trace_lineage(
            open_graph(spark, awkward), starts_df, direction, max_hops, per_start=True
        ),
        [row for row in expected if max_hops is None or row[2] <= max_hops],
    )


def test_incident_impact_only_propagates_forward_in_time(spark, tmp_path):
    before = datetime(2026, 1, 31)
    incident = datetime(2026, 2, 1)
    after = datetime(2026, 2, 2)
    records = [
        ("f", "a", before),
        ("f", "a", after),
        ("a", "b", after),
        ("b", "c", after),
        ("a", "spared", incident),
    ]
    folder = write_sources(
        tmp_path,
        info_tables=[table_row("f", table_type="FOREIGN")],
        table_lineage=[lineage_row(*record) for record in records],
    )
    expected = {"f": incident, "a": after, "b": after, "c": after}
    assert_same_rows(
        trace_in_time_order(spark, folder),
        [(f"{BASE_IRI}table/c/s/{name}", expected[name]) for name in expected],
    )


def test_shortest_paths_are_valid_and_minimal(spark, folder):
    successors = build_adjacency(table_edges(folder))
    relation = sql_relation(folder, "listed_tables")
    listed_tables = [dict(zip(relation.columns, row)) for row in relation.fetchall()]
    starts = {
        table["table_iri"]
        for table in listed_tables
        if table["table_type"] == "FOREIGN"
    }

    rows = find_lineage_shortest_paths(spark, folder).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [
            row
            for row in shortest_hop_counts(successors, starts).items()
            if row[0] not in starts
        ],
    )
    for table, hops, path in rows:
        assert path[0] in starts and path[-1] == table and len(path) == hops + 1
        assert all(dst in successors[src] for src, dst in zip(path, path[1:]))


def test_table_importance_matches_page_rank_on_reversed_edges(spark, folder):
    expected = page_rank((dst, src) for src, dst in table_edges(folder) if src != dst)
    assert dict(compute_table_importance(spark, folder).collect()) == pytest.approx(
        expected, rel=1e-11
    )


def test_downstream_reach(spark, folder):
    successors = build_adjacency(table_edges(folder))
    assert_same_rows(
        approx_downstream_reach(spark, folder),
        [
            (
                t,
                len(successors[t] - {t}),
                len(shortest_hop_counts(successors, [t]).keys() - {t}),
            )
            for t in successors
        ],
    )


def test_communities_have_high_modularity_and_stay_within_components(spark, medium):
    edges = [edge for edge in table_edges(medium) if edge[0] != edge[1]]
    rows = detect_lineage_communities(spark, medium).collect()
    labels = {row.table_iri: row.community_iri for row in rows}
    assert sorted(row.table_iri for row in rows) == sorted(build_adjacency(edges))
    assert modularity(edges, labels) > 0.8

    components = {
        table: component
        for table, component, _ in sql_rows(medium, "lineage_components")
    }
    for members in group_nodes_by_label(labels.items()):
        assert labels[min(members)] == min(members)
        assert len({components[table] for table in members}) == 1
    assert {row.community_iri: row.community_size for row in rows} == Counter(
        labels.values()
    )

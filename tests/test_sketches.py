import math
from collections import Counter, defaultdict

import pytest

from tests.support import assert_same_rows, sql_rows
from tripleweave.functions.iri import RDF_TYPE
from tripleweave.plans.profiling.sketches import (
    approx_hub_nodes,
    approx_table_readers,
    estimate_readers_from_sketches,
)


def links(triples):
    return [(s, p, o) for s, p, o, o_is_iri in triples if o_is_iri and p != RDF_TYPE]


def assert_heavy_hitters(estimates, exact_counts):
    total = exact_counts.total()
    assert {
        node for node in exact_counts if exact_counts[node] >= 0.002 * total
    } <= estimates.keys()
    for node, estimate in estimates.items():
        assert (
            exact_counts[node] >= 0.001 * total
            and abs(estimate - exact_counts[node]) <= 0.00025 * total
        )


def test_finds_hub_nodes_when_cardinality_exceeds_sketch_capacity(spark):
    triples = spark.range(600_000).selectExpr(
        "'s' AS s",
        "'p' AS p",
        "string(if(id % 10 = 0, -int(sqrt(id % 9973) / 2), id)) AS o",
        "true AS o_is_iri",
    )
    exact_counts = Counter(triples.toArrow()["o"].to_pylist())
    assert_heavy_hitters(dict(approx_hub_nodes(spark, triples).collect()), exact_counts)


def test_reader_estimates_are_within_tolerance_and_match_stored_sketches(spark, folder):
    readers = defaultdict(set)
    for actor, _, table, _, _, _, event_time in sql_rows(folder, "actor_accesses"):
        for period in (f"{event_time:%Y-%m}", "all") if table else ():
            readers[table, period].add(actor)
    rows = approx_table_readers(spark, folder).collect()
    assert {row[:2]: row[2] for row in rows} == pytest.approx(
        {key: len(readers[key]) for key in readers}, rel=0.05
    )
    assert_same_rows(
        rows, estimate_readers_from_sketches(spark.table("reader_sketches"))
    )

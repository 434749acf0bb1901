import json

import pyarrow.parquet as pq
import pytest

from tests.platforms import lineage_row, write_sources
from tests.support import (
    BASE_IRI,
    assert_same_rows,
    configured,
    local_path,
    triple_table,
)
from tripleweave.operators.dictionary import decode_triples
from tripleweave.operators.mapping import SPO
from tripleweave.operators.patterns import A, Literal, match
from tripleweave.plans.build.graph import (
    build_graph,
    build_graph_distinct,
)
from tripleweave.plans.build.validation import validate_graph, validate_sources
from tripleweave.plans.reasoning.entailment import entail_graph
from tripleweave.sources.schemas import LOG_TIME_COLUMNS

BEFORE_CUTOFF = {
    log: f"coalesce({time_col} < '2026-03-15', true)"
    for log, time_col in LOG_TIME_COLUMNS.items()
}


def read_parquet_rows(path, columns):
    return list(zip(*pq.ParquetFile(path).read(columns).to_pydict().values()))


@pytest.mark.parametrize("job", [build_graph, build_graph_distinct, entail_graph])
def test_graph_files_are_sorted_with_non_overlapping_ranges(spark, small, job):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        files = sorted(job(spark, small).inputFiles())
    rows = [row for file in files for row in read_parquet_rows(local_path(file), SPO)]
    assert len(files) > 1 and rows == sorted(rows)


def test_build_graph_uses_custom_namespace(spark, small):
    assert (
        build_graph(spark, small, namespace="urn:x:")
        .filter("NOT startswith(s, 'urn:x:')")
        .isEmpty()
    )


def test_unmapped_rows_are_quarantined(spark, tmp_path):
    unmapped_row = lineage_row(
        "t", entity_metadata={"sql_query_id": "saved", "notebook_id": "n"}
    )
    validate_sources(spark, write_sources(tmp_path, table_lineage=[unmapped_row]))
    ((mapping, row_json),) = spark.table("lost_rows").collect()
    assert (
        mapping == "map_query_lineage"
        and json.loads(row_json)["record_id"] == unmapped_row["record_id"]
    )


def test_validate_graph_counts_ontology_violations(spark):
    triples = [
        ("query/w/1", "queryCompute", "cluster/w/1"),
        ("query/w/1", "queryCompute", "dashboard/1"),
        ("user/1", "queryCompute", "table/c/s/t"),
        ("query/w/1", "queryCompute", Literal("a name")),
        ("table/c/s/t", "tableName", "table/c/s/t"),
        ("table/c/s/t", A, "Tabel"),
    ]
    assert_same_rows(
        validate_graph(spark, triple_table(spark, triples)),
        [
            (BASE_IRI + "queryCompute", True, 4, 1, 2),
            (BASE_IRI + "tableName", True, 1, 0, 1),
            (A, True, 1, 0, 1),
        ],
    )

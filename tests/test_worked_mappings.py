"""Test mappings, and the streams built on them, against handwritten expected triples. All names are fictional."""

from datetime import datetime

import pytest

from tests.platforms import lineage_row, statement_row, table_row, write_sources
from tests.support import BASE_IRI, assert_same_rows
from tripleweave.functions.iri import RDF_TYPE
from tripleweave.jobs import JOBS
from tripleweave.operators.frames import constant_table

EARLY = datetime(2026, 2, 1)
LATE = datetime(2026, 2, 2)


def iri(name):
    return name if name.startswith("region/") else BASE_IRI + name


def node(subject, rdf_class, **literals):
    return [
        (iri(subject), RDF_TYPE, BASE_IRI + rdf_class, True),
        *values(subject, **literals),
    ]


def values(subject, **literals):
    return [
        (iri(subject), BASE_IRI + predicate, text, False)
        for predicate, text in literals.items()
    ]


def links(subject, **targets):
    return [
        (iri(subject), BASE_IRI + predicate, iri(target), True)
        for predicate, target in targets.items()
    ]


@pytest.fixture(scope="module")
def platform(spark, tmp_path_factory):
    columns = [
        {"column_name": "a~b", "data_type": "INT"},
        None,
        {"column_name": None, "data_type": "INT"},
    ]
    flow_key = {"workspace_id": "w", "pipeline_id": "f"}
    full_metadata = {
        "notebook_id": "n 1",
        "sql_query_id": "q",
        "dlt_pipeline_info": {"dlt_pipeline_id": "f"},
    }
    unattributed_metadata = {
        "sql_query_id": "q",
        "dlt_pipeline_info": {"dlt_pipeline_id": None},
    }
    return write_sources(
        tmp_path_factory.mktemp("mapped"),
        metastores=[
            {
                "metastore_id": "1",
                "metastore_name": "",
                "cloud": "GCP",
                "region": "far north",
            },
            {"metastore_id": "2", "cloud": "aws"},
            {"metastore_id": "3", "cloud": "other", "region": "r"},
        ],
        workspaces=[
            {"workspace_id": "w", "workspace_name": " padded ", "status": "FAILED"}
        ],
        info_catalogs=[
            {"catalog_name": "a b+", "catalog_owner": "team", "metastore_id": key}
            for key in "19"
        ],
        info_schemata=[
            {
                "catalog_name": "c",
                "schema_name": "é",
                "schema_owner": "x",
                "function_names": ["f*", None],
            }
        ],
        info_tables=[
            table_row("t/1", table_type="VIEW", table_owner="X", table_columns=columns)
        ],
        info_volumes=2
        * [{"volume_catalog": "c", "volume_schema": "s", "volume_name": "100%"}],
        user_directory=[
            {"id": "u", "active": False, "emails": [{"value": "A@example.com"}, None]},
            {"id": "v"},
        ],
        warehouse_changes=[
            {"workspace_id": "w", "warehouse_id": "h", "warehouse_name": name}
            for name in "ab"
        ],
        cluster_changes=[
            {
                "workspace_id": "w",
                "cluster_id": "k",
                "dbr_version": "9",
                "owned_by": "x",
            }
        ],
        flow_changes=[
            flow_key | {"change_time": LATE, "name": "Z", "run_as": "loses the tie"},
            flow_key
            | {
                "change_time": LATE,
                "name": "a",
                "created_by": "x",
                "delete_time": LATE,
            },
            flow_key | {"change_time": EARLY, "name": "z", "run_as": "superseded"},
            flow_key | {"name": "undated"},
        ],
        query_history=[
            *2
            * [
                statement_row(
                    "1", "u", compute={"warehouse_id": "h", "cluster_id": "k"}
                )
            ],
            statement_row("2", None, compute={"cluster_id": "k"}),
        ],
        table_lineage=[
            lineage_row("in", "out", statement_id="1", entity_metadata=full_metadata),
            lineage_row("in", statement_id="2", entity_metadata={"notebook_id": "n 1"}),
            lineage_row("in", "out", entity_metadata=unattributed_metadata),
        ],
    )


TRIPLES = {
    "map_metastores": [
        *node("metastore/1", "Metastore", metastoreId="1", metastoreName=""),
        *links("metastore/1", metastoreRegion="region/GCP/far north"),
        *node("metastore/2", "Metastore", metastoreId="2"),
        *node("metastore/3", "Metastore", metastoreId="3"),
        *links("metastore/3", metastoreRegion="region/other/r"),
    ],
    "map_regions": [
        *node("region/GCP/far north", "Region"),
        *links("region/GCP/far north", regionCloud="GoogleCloud"),
        *node("region/other/r", "Region"),
    ],
    "map_workspaces": node(
        "workspace/w", "Workspace", workspaceName=" padded ", workspaceStatus="FAILED"
    ),
    "map_catalogs": 2
    * node("catalog/a+b%2B", "Catalog", catalogName="a b+", catalogOwnerEmail="team"),
    "map_catalog_metastore": [
        *links("catalog/a+b%2B", inMetastore="metastore/1"),
        *links("catalog/a+b%2B", inMetastore="metastore/9"),
    ],
    "map_schemata": [
        *node("schema/c/%C3%A9", "Schema", schemaName="é", schemaOwnerEmail="x"),
        *links("schema/c/%C3%A9", inCatalog="catalog/c"),
    ],
    "map_functions": [
        *node("function/c/%C3%A9/f*", "Function", functionName="f*"),
        *links("function/c/%C3%A9/f*", functionInSchema="schema/c/%C3%A9"),
    ],
    "map_tables": [
        *node(
            "table/c/s/t%2F1",
            "Table",
            tableName="t/1",
            tableType="VIEW",
            tableOwnerEmail="X",
        ),
        *links("table/c/s/t%2F1", tableInSchema="schema/c/s"),
    ],
    "map_columns": [
        *node(
            "column/c/s/t%2F1/a%7Eb", "Column", columnName="a~b", columnDataType="INT"
        ),
        *links("column/c/s/t%2F1/a%7Eb", inTable="table/c/s/t%2F1"),
    ],
    "map_volumes": [
        *2 * node("volume/c/s/100%25", "Volume", volumeName="100%"),
        *2 * links("volume/c/s/100%25", volumeInSchema="schema/c/s"),
    ],
    "map_users": [
        *node("user/u", "User", userId="u", userEmail="A@example.com"),
        *node("user/v", "User", userId="v"),
    ],
    "map_warehouses": [
        *node("warehouse/w/h", "Warehouse", warehouseId="h", warehouseName="a"),
        *node("warehouse/w/h", "Warehouse", warehouseId="h", warehouseName="b"),
        *2 * links("warehouse/w/h", warehouseInWorkspace="workspace/w"),
    ],
    "map_clusters": [
        *node(
            "cluster/w/k",
            "Cluster",
            clusterId="k",
            dbrVersion="9",
            clusterOwnerEmail="x",
        ),
        *links("cluster/w/k", clusterInWorkspace="workspace/w"),
    ],
    "map_flows": [
        *node(
            "pipeline/w/f",
            "Pipeline",
            pipelineId="f",
            pipelineName="a",
            pipelineCreatorEmail="x",
        ),
        *links("pipeline/w/f", pipelineInWorkspace="workspace/w"),
    ],
    "map_query_history": [
        *2 * node("query/w/1", "Query", statementId="1"),
        *2
        * links(
            "query/w/1",
            executedBy="user/u",
            executedInWorkspace="workspace/w",
            queryCompute="warehouse/w/h",
        ),
        *node("query/w/2", "Query", statementId="2"),
        *links(
            "query/w/2", executedInWorkspace="workspace/w", queryCompute="cluster/w/k"
        ),
    ],
    "map_notebook_lineage": [
        *2 * links("notebook/w/n 1", notebookReadTable="table/c/s/in"),
        *links("notebook/w/n 1", notebookWriteTable="table/c/s/out"),
    ],
    "map_query_lineage": links(
        "query/w/1", queryReadTable="table/c/s/in", queryWriteTable="table/c/s/out"
    ),
    "map_flow_lineage": links(
        "pipeline/w/f",
        pipelineReadTable="table/c/s/in",
        pipelineWriteTable="table/c/s/out",
    ),
}


@pytest.mark.parametrize("name", TRIPLES)
def test_mapping_emits_expected_triples_for_each_row(spark, platform, name):
    assert_same_rows(JOBS[name](spark, platform), TRIPLES[name])


def test_map_columns_accepts_flat_dataframe_or_view_name(spark, platform):
    columns_df = constant_table(
        spark,
        [
            ("c", "s", "t 1", "a/b", "INT"),
            ("c", "s", "t 1", None, "INT"),
            ("c", None, "t", "a", "INT"),
        ],
        "table_catalog string, table_schema string, table_name string, column_name string, data_type string",
    )
    columns_df.createOrReplaceTempView("column_listing")
    column = "column/c/s/t+1/a%2Fb"
    expected = node(column, "Column", columnName="a/b", columnDataType="INT") + links(
        column, inTable="table/c/s/t+1"
    )
    for source in (columns_df, "column_listing"):
        assert_same_rows(JOBS["map_columns"](spark, platform, source), expected)

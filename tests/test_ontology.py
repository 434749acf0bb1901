from collections import Counter

import pytest
from tests.platforms import generate_edge_case_sources, table_row, write_sources
from tests.support import BASE_IRI, assert_same_rows, sql_rows
from tripleweave.functions.iri import RDF_TYPE
from tripleweave.ontology.privileges import PRIVILEGES
from tripleweave.plans.access.grants import classify_grants, privilege_taxonomy


@pytest.fixture
def uses(folder):
    return Counter(
        o if p == RDF_TYPE else p for _, p, o, _ in sql_rows(folder, "distinct_triples")
    )


def test_privilege_counts_per_action():
    assert Counter(privilege.action for privilege in PRIVILEGES) == {
        **{
            "Access": 1,
            "AllPrivileges": 14,
            "ApplyTag": 6,
            "Browse": 4,
            "Create": 31,
            "Execute": 5,
            "Manage": 14,
        },
        **{
            "Modify": 5,
            "Read": 5,
            "Refresh": 3,
            "Select": 6,
            "Set": 1,
            "Use": 12,
            "Write": 5,
        },
    }
    assert len({privilege.label for privilege in PRIVILEGES}) == 47


def test_parent_securable_includes_child_privileges():
    def get_labels(*families):
        return {
            privilege.label for privilege in PRIVILEGES if privilege.family in families
        }

    assert (
        get_labels("Table", "View", "MaterializedView", "Volume")
        < get_labels("Schema")
        < get_labels("Catalog")
    )


def test_grants_are_classified_by_family_and_exact_label(spark, tmp_path):
    def make_grants(*labels):
        return [None, *({"grantee": "team", "privilege": label} for label in labels)]

    folder = write_sources(
        tmp_path,
        info_catalogs=[
            {
                "catalog_name": "c",
                "grants": make_grants("USE CATALOG", "use catalog", None),
            }
        ],
        info_tables=[
            table_row("t", grants=make_grants("MODIFY", "MODIFY")),
            table_row("v", table_type="VIEW", grants=make_grants("MODIFY")),
            table_row(
                "m", table_type="MATERIALIZED_VIEW", grants=make_grants("REFRESH")
            ),
        ],
    )
    assert_same_rows(
        classify_grants(spark, folder),
        [
            (
                BASE_IRI + "catalog/c",
                "Catalog",
                "team",
                "USE CATALOG",
                ["CatalogUseCatalog", "UseCatalog"],
                "Use",
            ),
            (BASE_IRI + "catalog/c", "Catalog", "team", "use catalog", None, None),
            (BASE_IRI + "catalog/c", "Catalog", "team", None, None, None),
            *2
            * [
                (
                    BASE_IRI + "table/c/s/t",
                    "Table",
                    "team",
                    "MODIFY",
                    ["TableModify"],
                    "Modify",
                )
            ],
            (BASE_IRI + "table/c/s/v", "View", "team", "MODIFY", None, None),
            (
                BASE_IRI + "table/c/s/m",
                "MaterializedView",
                "team",
                "REFRESH",
                ["MaterializedViewRefresh"],
                "Refresh",
            ),
        ],
    )


def test_classification_does_not_drop_or_duplicate_grants(spark, awkward):
    source_grants = [
        grant
        for rows in generate_edge_case_sources(seed=1).values()
        for row in rows
        for grant in row.get("grants") or ()
    ]
    assert_same_rows(
        classify_grants(spark, awkward).select("grantee", "privilege"),
        [(grant["grantee"], grant["privilege"]) for grant in source_grants if grant],
    )


def test_taxonomy_counts_match_classified_grants(spark, folder):
    class_counts = Counter(
        name
        for row in classify_grants(spark, folder).collect()
        for name in row.privilege_classes or ()
    )
    assert_same_rows(
        privilege_taxonomy(spark, folder),
        [(*row, class_counts[row.privilege_class]) for row in PRIVILEGES],
    )

"""Check scan and shuffle counts in the physical plans of jobs that read large sources."""

import re
from collections import Counter

import pytest

from tests.support import configured, physical_plan
from tripleweave.jobs import JOBS


def scans(df):
    with configured(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        return Counter(re.findall(r"(\w+)\.parquet", physical_plan(df)))


@pytest.mark.parametrize(
    "name",
    [
        "match_optional_compute",
        "compute_usage",
        "catalog_read_usage",
        "graph_class_summary",
    ],
)
def test_report_scans_each_source_once(spark, small, name):
    scan_counts = scans(JOBS[name](spark, small))
    assert scan_counts["query_history"] == max(scan_counts.values()) == 1


@pytest.mark.parametrize(
    ("name", "most"),
    [("match_optional_compute", 2), ("compute_usage", 8), ("catalog_read_usage", 9)],
)
def test_statement_reports_stay_within_shuffle_limit(spark, small, name, most):
    assert (
        physical_plan(JOBS[name](spark, small)).count("Exchange hashpartitioning")
        <= most
    )

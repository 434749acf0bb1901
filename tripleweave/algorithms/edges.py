"""Transformations on edge tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripleweave.operators.joins import skew_join


def join_endpoint_labels(
    edges: DataFrame, labels: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a ``node, label`` table to both edge endpoints, adding ``src_label`` and ``dst_label``."""
    for endpoint in ("src", "dst"):
        edges = skew_join(
            edges,
            labels.selectExpr(f"node AS {endpoint}", f"label AS {endpoint}_label"),
            endpoint,
            how,
        )
    return edges


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse, with ``forward`` set to true for the original."""
    return edges.selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (src, dst, forward)"
    )


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst`` on every edge."""
    return edges.withColumns({"src": col("dst"), "dst": col("src")})

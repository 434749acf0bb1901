"""Helpers for operators that run NumPy or Arrow code inside Spark tasks."""

import os
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession

import tripleweave


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this library's location on the driver to the workers' ``PYTHONPATH``, in case it is not installed."""
    import_root = str(Path(tripleweave.__file__).resolve().parent.parent)
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if import_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, import_root])


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def local_roots(left: np.ndarray, right: np.ndarray, node_count: int) -> np.ndarray:
    """Given edges between nodes ``0 .. node_count - 1``, return the smallest node in each node's component.

    Tasks emit these roots instead of their edges, which preserves connectivity with at most one row per node.
    """
    roots = np.arange(node_count)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots

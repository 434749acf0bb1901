"""Input types accepted by jobs."""

from collections.abc import Iterable
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from tripleweave.operators.graph import Graph, MappedGraph, as_graph
from tripleweave.operators.mapping import Mapping
from tripleweave.plans.mappings.definitions import select_mappings
from tripleweave.sources import Sources, open_sources

# The raw sources, or the directory that contains them as Parquet.
SourceInput = Sources | str | PathLike

# Jobs that only need triples also accept a prebuilt graph or triple table.
GraphInput = SourceInput | Graph | DataFrame


def open_graph(
    spark: SparkSession, source: GraphInput, include: Iterable[str | Mapping] = ()
) -> Graph:
    """Open a graph or triple table as is, or map raw sources with the default mappings plus ``include``."""
    if isinstance(source, Graph | DataFrame):
        return as_graph(source)
    return MappedGraph(open_sources(spark, source), select_mappings(include))

"""Build, reason over and analyse an RDF graph of a data platform's metadata with PySpark."""

from tripleweave.functions.iri import Namespace
from tripleweave.operators.graph import MappedGraph, TripleTable
from tripleweave.operators.mapping import Mapping
from tripleweave.operators.patterns import (
    ANY,
    A,
    Inverse,
    Iri,
    Literal,
    describe,
    exists,
    follow_path,
    match,
    optional,
)
from tripleweave.operators.terms import (
    Constant,
    Each,
    FirstOf,
    Link,
    Node,
    OnlyIf,
    Template,
    Value,
)
from tripleweave.sources import Files, Sources
from tripleweave.storage.scratch import scratch_scope
from tripleweave.storage.versions import VersionedFolder

__all__ = [
    "A",
    "ANY",
    "Constant",
    "Each",
    "Files",
    "FirstOf",
    "Inverse",
    "Iri",
    "Link",
    "Literal",
    "MappedGraph",
    "Mapping",
    "Namespace",
    "Node",
    "OnlyIf",
    "Sources",
    "Template",
    "TripleTable",
    "Value",
    "VersionedFolder",
    "describe",
    "exists",
    "follow_path",
    "match",
    "optional",
    "scratch_scope",
]

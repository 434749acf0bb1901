"""Deterministic IRIs computed from key columns.

Sources with the same keys mint the same IRI, so building the graph needs no join. A null key
produces a null IRI, so rows with missing keys are never merged into one spurious node.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    substr,
    substring_index,
    url_encode,
    when,
)

RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
RDFS = "http://www.w3.org/2000/01/rdf-schema#"
OWL = "http://www.w3.org/2002/07/owl#"
RDF_TYPE = RDF + "type"

# Matches the scheme prefix of an absolute IRI (RFC 3986).
SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:"

# Node kinds keyed by user-defined names, mapped to their key fields. Names are URL-encoded.
NAMED_KINDS = {
    "catalog": ("catalog",),
    "schema": ("catalog", "schema"),
    "table": ("catalog", "schema", "table"),
    "column": ("catalog", "schema", "table", "column"),
    "volume": ("catalog", "schema", "volume"),
    "function": ("catalog", "schema", "function"),
    "principal": ("address or group",),
}

# Node kinds keyed by platform-assigned ids, mapped to their key fields. Ids are not encoded.
IDENTIFIED_KINDS = {
    "region": ("cloud", "region"),
    "metastore": ("metastore",),
    "workspace": ("workspace",),
    "user": ("user",),
    "warehouse": ("workspace", "warehouse"),
    "cluster": ("workspace", "cluster"),
    "query": ("workspace", "statement"),
    "notebook": ("workspace", "notebook"),
    "pipeline": ("workspace", "pipeline"),
    "job": ("workspace", "job"),
    "task": ("workspace", "job", "task"),
}


def as_column(value: Column | str) -> Column:
    """Convert a column name or dotted field path to a Column. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def iri_template(prefix: str, *segments: Column | str) -> Column:
    """Concatenate ``prefix`` and the slash-separated segments. Returns null if any segment is null."""
    parts = []
    for index, segment in enumerate(segments):
        parts += [lit("/" if index else prefix), as_column(segment).cast("string")]
    return concat(*parts)


def encode_segments(*names: Column | str) -> Column:
    """Join names into a path, URL-encoding each to prevent collisions."""
    return iri_template("", *(url_encode(name) for name in names))


@dataclass(frozen=True)
class Namespace:
    """The base IRI shared by a graph's nodes, classes and predicates."""

    base: str = "http://example.org/ontology/"

    def term(self, name: str) -> str:
        """Expand a local name such as ``tableName``. An absolute IRI is returned unchanged."""
        return name if re.match(SCHEME, name) else self.base + name

    def local_name(self, iri: Column | str) -> Column:
        """Strip the namespace prefix from an IRI, if present."""
        iri = as_column(iri)
        return when(
            iri.startswith(self.base), substr(iri, lit(len(self.base) + 1))
        ).otherwise(iri)

    def node(self, kind: str, *keys: Column | str) -> Column:
        """Mint the IRI of a node, for example ``node("schema", "catalog_name", "schema_name")``.

        Regions belong to a cloud rather than to the platform, so their IRIs are relative.
        """
        key_fields = NAMED_KINDS.get(kind) or IDENTIFIED_KINDS.get(kind)
        if key_fields is None:
            raise ValueError(
                f"unknown kind of node {kind!r}; use iri_template for kinds of your own"
            )
        if len(keys) != len(key_fields):
            raise ValueError(
                f"a {kind} is identified by ({', '.join(key_fields)}), got {len(keys)} key(s)"
            )
        prefix = f"{kind}/" if kind == "region" else f"{self.base}{kind}/"
        return iri_template(
            prefix, *(map(url_encode, keys) if kind in NAMED_KINDS else keys)
        )

    def kind_of(self, iri: Column | str) -> Column:
        """Extract the node kind from an IRI minted by :meth:`node`."""
        return substring_index(self.local_name(iri), "/", 1)


DEFAULT_NS = Namespace()

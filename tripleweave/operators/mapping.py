"""Declarative mappings from rows to triples."""

import operator
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    explode_outer,
    expr,
    isnotnull,
    lit,
    transform,
    when,
)
from pyspark.sql.types import DataType, StringType

from tripleweave.functions.iri import DEFAULT_NS, RDF_TYPE, Namespace
from tripleweave.functions.text import literal_text, sql_string
from tripleweave.operators.terms import Constant, KeyedLink, Term
from tripleweave.sources import Sources

SPO = ("s", "p", "o")
TRIPLE_COLUMNS = (*SPO, "o_is_iri")
TRIPLE_SCHEMA = "s string, p string, o string, o_is_iri boolean"


@dataclass(frozen=True, eq=False)
class Mapping:
    """A specification for converting the rows of one source to triples.

    Attributes:
        name: The name of the mapping's view and its entry in validation reports. Mappings that share a name
            are exposed and reported together.
        source: A source name, a catalog table name or a DataFrame.
        subject: The node that a row describes.
        rdf_class: The subject's class, if the mapping asserts one.
        properties: Predicate-object pairs. Predicates and classes are local names or
            absolute IRIs.
        where: A row filter, given as a condition or as the path of a field that must not be null.
        derive: A transformation applied to the source first, for example to select the latest records.
        derive_reads: The source fields required by ``derive``.
        distinct: Whether a graph deduplicates the mapping's triples, at the cost of a shuffle.
        keyed: Declares that rows with equal subject keys are duplicates, which makes deduplication cheaper.
    """

    name: str
    source: str | DataFrame
    subject: Term
    rdf_class: str | None = None
    properties: Sequence[tuple[str, Term]] = ()
    where: str | Column | None = None
    derive: Callable[[DataFrame], DataFrame] | None = None
    derive_reads: Sequence[str] = ()
    distinct: bool = False
    keyed: bool = False

    def __post_init__(self):
        if not self.subject.is_iri or self.subject.is_list:
            raise ValueError(f"the subject of {self.name} must be a single IRI")
        is_single_valued = not any(term.is_list for _, term in self.properties)
        has_unique_predicates = len(dict(self.pairs())) == len(self.pairs())
        if self.keyed and not (
            isinstance(self.subject, KeyedLink)
            and is_single_valued
            and has_unique_predicates
        ):
            raise ValueError(
                f"to be keyed, {self.name} needs a subject made of keys and one object per predicate"
            )

    @property
    def fields(self) -> set[str]:
        """The source columns and nested fields that the mapping references by name."""
        if self.derive:
            return set(self.derive_reads)
        inputs = [self.where, *self.subject.inputs]
        inputs += [column for _, term in self.properties for column in term.inputs]
        return {column for column in inputs if isinstance(column, str)}

    def pairs(self) -> list[tuple[str, Term]]:
        """Return the predicate-object pairs, starting with ``rdf:type`` if a class is set."""
        return (
            [(RDF_TYPE, Constant(self.rdf_class)), *self.properties]
            if self.rdf_class
            else list(self.properties)
        )

    def condition(self) -> Column:
        """Return the mapping's row filter as a boolean column."""
        if self.where is None:
            return lit(True)
        return isnotnull(self.where) if isinstance(self.where, str) else self.where

    def may_share_subject(self) -> Column:
        """Flag rows with a slash in a key, since different keys could then produce the same subject IRI."""
        return concat_ws("", *self.subject.inputs).contains("/")

    def yields_triples(self, ns: Namespace) -> Column:
        """Flag rows that produce at least one triple, assuming they pass the row filter."""
        has_object = reduce(
            operator.or_, (term.is_present(ns) for _, term in self.pairs()), lit(False)
        )
        return self.subject.is_present(ns) & has_object

    def read(self, sources: Sources) -> DataFrame:
        """Read the source and apply ``derive``, but not the ``where`` filter."""
        df = (
            sources.read(self.source, *self.fields)
            if isinstance(self.source, str)
            else self.source
        )
        return self.derive(df) if self.derive else df

    def over(self, source: str | DataFrame) -> "Mapping":
        """Return a copy that reads from ``source``, which must already match the output of ``derive``."""
        return replace(self, source=source, derive=None, derive_reads=())

    def overlaps(self, other: "Mapping", ns: Namespace) -> bool:
        """Return whether this mapping and ``other`` could emit the same triple."""
        return any(
            ns.term(predicate) == ns.term(other_predicate)
            and not term.differs_from(other_term, ns)
            for predicate, term in self.pairs()
            for other_predicate, other_term in other.pairs()
        )

    def only(
        self,
        ns: Namespace,
        predicates: Collection[str] | None,
        classes: Collection[str] | None = None,
    ) -> "Mapping":
        """Return a copy limited to ``predicates`` and, for class assertions, ``classes``. None disables a filter."""

        def is_selected(name: str, selection: Collection[str] | None) -> bool:
            return selection is None or ns.term(name) in map(ns.term, selection)

        keep_class = (
            self.rdf_class
            and is_selected(RDF_TYPE, predicates)
            and is_selected(self.rdf_class, classes)
        )
        properties = [
            (name, term)
            for name, term in self.properties
            if is_selected(name, predicates)
        ]
        return replace(
            self,
            rdf_class=self.rdf_class if keep_class else None,
            properties=properties,
        )


def get_source_fields(mappings: Sequence[Mapping]) -> set[str]:
    """Return all fields that the given mappings reference by name in their shared source."""
    return set().union(*(mapping.fields for mapping in mappings))


def map_rows(
    df: DataFrame,
    mappings: Sequence[Mapping],
    ns: Namespace = DEFAULT_NS,
    keep: Sequence[str] = (),
    tagged: bool = False,
) -> DataFrame:
    """Unpivot a batch or streaming DataFrame into triples for all ``mappings``, in one scan with no shuffle.

    Duplicate rows produce duplicate triples. Columns in ``keep`` are passed through to each triple,
    and ``tagged`` adds a ``mapping`` column with the name of the mapping that emitted it.
    """
    return _unpivot(*_project_terms(df, mappings, ns), keep, tagged)


def map_keyed_rows(
    df: DataFrame,
    mapping: Mapping,
    ns: Namespace = DEFAULT_NS,
    keep: Sequence[str] = (),
    tagged: bool = False,
) -> DataFrame:
    """Return the distinct triples of a ``keyed`` mapping with their occurrence count in ``copies``.

    Duplicates are counted before the unpivot, which shuffles one row per subject rather than one per triple.
    The rare rows whose subject may collide with that of a different row are counted per triple.
    """
    terms, specs = _project_terms(df, [mapping], ns)
    spec_index = explode_outer(
        when(mapping.may_share_subject(), expr(f"sequence(1, {len(specs)})"))
    )
    object_exprs = [
        f"if(_only != {index}, NULL, {spec.o}) AS {spec.o}"
        for index, spec in enumerate(specs, 1)
    ]
    terms = terms.withColumn("_only", spec_index).selectExpr(
        specs[0].s, *object_exprs, *keep
    )
    return _unpivot(
        terms.groupBy(*terms.columns).agg(expr("count(*) AS copies")),
        specs,
        [*keep, "copies"],
        tagged,
    )


class _TripleSpec(NamedTuple):
    """A template for one triple per row; ``s`` and ``o`` are the subject and object column names."""

    s: str
    p: str
    o: str
    term: Term
    mapping: str


def _project_terms(
    df: DataFrame, mappings: Sequence[Mapping], ns: Namespace
) -> tuple[DataFrame, list[_TripleSpec]]:
    """Filter to rows that match any mapping, and add a string column for every subject and object."""
    columns, specs = {}, []
    for index, mapping in enumerate(mappings):
        subject = mapping.subject.column(ns)
        columns[f"_s{index}"] = (
            subject if mapping.where is None else when(mapping.condition(), subject)
        )
        for predicate, term in mapping.pairs():
            specs.append(
                _TripleSpec(
                    f"_s{index}",
                    ns.term(predicate),
                    f"_o{len(specs)}",
                    term,
                    mapping.name,
                )
            )
            columns[specs[-1].o] = term.column(ns)
    if all(mapping.where is not None for mapping in mappings):
        df = df.filter(
            reduce(operator.or_, (mapping.condition() for mapping in mappings))
        )

    terms = df.withColumns(columns)
    data_types = {field.name: field.dataType for field in terms.schema}
    string_casts = {
        spec.o: _as_text(spec, data_types[spec.o])
        for spec in specs
        if data_types[spec.o] != StringType()
    }
    return terms.withColumns(string_casts) if string_casts else terms, specs


def _as_text(spec: _TripleSpec, data_type: DataType) -> Column:
    if spec.term.is_list:
        return transform(
            spec.o, lambda element: literal_text(element, data_type.elementType)
        )
    return literal_text(col(spec.o), data_type)


def _unpivot(
    terms: DataFrame, specs: Sequence[_TripleSpec], keep: Sequence[str], tagged: bool
) -> DataFrame:
    has_lists = any(spec.term.is_list for spec in specs)
    structs = []
    for spec in specs:
        object_expr = (
            f"array({spec.o})" if has_lists and not spec.term.is_list else spec.o
        )
        fields = f"{spec.s} AS s, {sql_string(spec.p)} AS p, {object_expr} AS o, {spec.term.is_iri} AS o_is_iri"
        structs.append(
            f"struct({fields}, {sql_string(spec.mapping)} AS mapping)"
            if tagged
            else f"struct({fields})"
        )

    triples = terms.selectExpr(f"inline(array({', '.join(structs)}))", *keep)
    if has_lists:
        triples = triples.withColumn("o", explode("o"))
    return triples.filter("s IS NOT NULL AND o IS NOT NULL")

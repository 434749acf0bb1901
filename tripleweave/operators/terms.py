"""Term maps that compute a triple's subject or object from a row, modeled on W3C R2RML.

A term's inputs can be column names, dotted field paths or any scalar ``Column``. Terms are not bound to a
namespace and, when given names, need no Spark session, so mappings can be declared as constants.
"""

import operator
from abc import ABC, abstractmethod
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, exists, isnotnull, lit, when

from tripleweave.functions.iri import Namespace, as_column, iri_template


class Term(ABC):
    """Base class for subjects and objects. Triples that use a term are skipped where it is null."""

    is_iri = True
    is_list = False

    def __init__(self, *inputs: Column | str):
        self.inputs = inputs
        self._built: dict[Namespace, Column] = {}

    def column(self, ns: Namespace) -> Column:
        """Return the term's column expression, cached per namespace because building it takes many JVM calls."""
        if ns not in self._built:
            self._built[ns] = self._build(ns)
        return self._built[ns]

    def is_present(self, ns: Namespace) -> Column:
        """Return a boolean column that is true where this term has a non-null value."""
        value = self.column(ns)
        return (
            exists(value, isnotnull).eqNullSafe(True)
            if self.is_list
            else value.isNotNull()
        )

    def differs_from(self, other: "Term", ns: Namespace) -> bool:
        """Return whether the two terms are guaranteed never to have the same value."""
        return False

    @abstractmethod
    def _build(self, ns: Namespace) -> Column: ...


class Constant(Term):
    """A constant IRI, given as a local name or an absolute IRI."""

    def __init__(self, name: str):
        super().__init__()
        self.name = name

    def differs_from(self, other: Term, ns: Namespace) -> bool:
        return isinstance(other, Constant) and ns.term(other.name) != ns.term(self.name)

    def _build(self, ns: Namespace) -> Column:
        return lit(ns.term(self.name))


class KeyedLink(Term):
    """An IRI built from key columns. It is null if and only if any key is null."""

    def is_present(self, ns: Namespace) -> Column:
        """Null-check the keys rather than the IRI to allow predicate pushdown."""
        return reduce(operator.and_, map(isnotnull, self.inputs))


class Node(KeyedLink):
    """The IRI of a platform node of the given kind, built from its keys without a join."""

    def __init__(self, kind: str, *keys: Column | str):
        super().__init__(*keys)
        self.kind = kind

    def _build(self, ns: Namespace) -> Column:
        return ns.node(self.kind, *self.inputs)


class Template(KeyedLink):
    """An IRI built from a local or absolute prefix and pre-encoded path segments."""

    def __init__(self, prefix: str, *segments: Column | str):
        super().__init__(*segments)
        self.prefix = prefix

    def _build(self, ns: Namespace) -> Column:
        return iri_template(ns.term(self.prefix), *self.inputs)


class Value(Term):
    """A literal holding a value of any type."""

    is_iri = False

    def __init__(self, value: Column | str):
        super().__init__(value)

    def _build(self, ns: Namespace) -> Column:
        return as_column(self.inputs[0])


class Link(Value):
    """An IRI read directly from a column."""

    is_iri = True


class Each(Value):
    """One literal per array element, or one IRI per element if ``links`` is true."""

    is_list = True

    def __init__(self, values: Column | str, links: bool = False):
        super().__init__(values)
        self.is_iri = links


class FirstOf(Term):
    """The first non-null value among several terms of the same type."""

    def __init__(self, *terms: Term):
        term_types = {(term.is_iri, term.is_list) for term in terms}
        if len(term_types) != 1:
            raise ValueError(
                "the alternatives must be all links or all literals, and all lists or none"
            )
        super().__init__(*(column for term in terms for column in term.inputs))
        self.terms = terms
        self.is_iri, self.is_list = term_types.pop()

    def _build(self, ns: Namespace) -> Column:
        return coalesce(*(term.column(ns) for term in self.terms))


class OnlyIf(Term):
    """A conditional term that is null unless a boolean column is true."""

    def __init__(self, condition: Column | str, term: Term):
        super().__init__(condition, *term.inputs)
        self.term = term
        self.is_iri = term.is_iri
        self.is_list = term.is_list

    def _build(self, ns: Namespace) -> Column:
        return when(as_column(self.inputs[0]), self.term.column(ns))

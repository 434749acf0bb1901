"""Graph patterns as DataFrame operators, based on the W3C SPARQL 1.1 algebra.

A pattern is a tuple ``(subject, predicate, object)``, and each position holds one of:

* ``"?name"``: a variable, which becomes the column ``name``;
* ``ANY``: a wildcard, which is omitted from the result;
* any other string: a local name or an absolute IRI;
* ``Iri(text)`` or ``Literal(text)``: exactly that term;
* a tuple of the previous two kinds: matches any of its elements.

Results are ordinary DataFrames of distinct solutions, ready to be filtered, grouped and sorted. A
variable that only appears in object position can be bound to a literal or an IRI. Such a variable gets
an extra ``<name>_is_iri`` column, and a literal never matches an IRI.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    explode,
    explode_outer,
    lit,
    when,
)

from tripleweave.functions.iri import RDF_TYPE, Namespace
from tripleweave.operators.graph import Graph, as_graph
from tripleweave.operators.joins import grid_join, key_hash, never_broadcast, skew_join
from tripleweave.operators.mapping import SPO, TRIPLE_COLUMNS
from tripleweave.storage.scratch import materialize

A = RDF_TYPE
ANY = "?"


@dataclass(frozen=True)
class Iri:
    """An IRI that is used verbatim, even if it is relative."""

    text: str


@dataclass(frozen=True)
class Literal:
    """A literal matched by its exact text."""

    text: str


Position = str | Iri | Literal | tuple[str | Iri | Literal, ...]
Pattern = tuple[Position, Position, Position]


@dataclass(frozen=True)
class Inverse:
    """A property path step traversed from object to subject."""

    predicate: Position


def match(
    graph: Graph | DataFrame, *patterns: Pattern, repeats: bool = False
) -> DataFrame:
    """Evaluate a basic graph pattern, joining the triple patterns in the order given.

    Every pattern must share a variable with an earlier one; cross joins are not supported. Setting ``repeats``
    allows duplicate solutions, which saves a shuffle when the caller counts distinct values anyway.
    """
    graph = as_graph(graph)
    iri_vars = {
        _parse_variable(position) for pattern in patterns for position in pattern[:2]
    }
    return reduce(
        join,
        (_bind_variables(graph, pattern, iri_vars, repeats) for pattern in patterns),
    )


def describe(
    graph: Graph | DataFrame,
    subject: str,
    of_class: str | None = None,
    **predicates: str,
) -> DataFrame:
    """Pivot each subject's optional properties into columns with one scan and one shuffle instead of a join each.

    Returns the ``subject`` column and one column per keyword, holding that predicate's object or null. Includes
    instances of ``of_class`` or, if it is unset, subjects with any of the predicates. Multiple objects produce
    multiple rows but are collected into an array first, so use this only for predicates with few values per subject.
    """
    graph = as_graph(graph)
    triples = graph.rows(
        [A, *predicates.values()], classes=[of_class] if of_class else []
    )
    object_sets = [
        collect_set(when(col("p") == graph.ns.term(predicate), col("o"))).alias(name)
        for name, predicate in predicates.items()
    ]
    is_selected = bool_or(
        (col("p") == A) & col("o_is_iri") if of_class else col("p") != A
    )
    pivoted = (
        triples.groupBy(key_hash("s"), "s")
        .agg(is_selected.alias("_wanted"), *object_sets)
        .filter("_wanted")
    )
    for name in predicates:
        pivoted = pivoted.withColumn(name, explode_outer(name))
    return pivoted.select(col("s").alias(subject), *predicates)


def join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join two solution sets on their shared variables."""
    join_keys = [name for name in left.columns if name in right.columns]
    if not join_keys:
        raise ValueError(f"no variable connects {left.columns} with {right.columns}")
    iri_flags = [f"{name}_is_iri" for name in join_keys if not name.endswith("_is_iri")]
    # A join on object variables only, such as a shared address, can be many-to-many.
    is_many_to_many = how == "inner" and set(iri_flags) <= set(join_keys)

    # A side without a variable's _is_iri column binds that variable to IRIs only.
    for flag in iri_flags:
        if flag in right.columns and flag not in left.columns:
            right = right.filter(flag).drop(flag)
        elif flag in left.columns and flag not in right.columns:
            right = right.withColumn(flag, lit(True))
            join_keys.append(flag)

    right_only_cols = [name for name in right.columns if name not in join_keys]
    if right_only_cols and how in ("left_semi", "left_anti"):
        right, right_only_cols = right.select(*join_keys).distinct(), []
    joined = (
        grid_join(left, right, join_keys)
        if is_many_to_many
        else skew_join(left, right, join_keys, how)
    )
    return joined.select(*left.columns, *right_only_cols)


def optional(
    solutions: DataFrame, graph: Graph | DataFrame, *patterns: Pattern
) -> DataFrame:
    """Left join ``solutions`` to the matches of ``patterns``, leaving nulls where there is no match.

    A null in ``solutions`` matches nothing, so a later optional pattern can build on an earlier one.
    """
    return join(solutions, match(graph, *patterns), "left")


def exists(
    solutions: DataFrame,
    graph: Graph | DataFrame,
    *patterns: Pattern,
    negate: bool = False,
) -> DataFrame:
    """Filter to the solutions for which ``patterns`` have a match, or have none if ``negate`` is set."""
    return join(
        solutions, match(graph, *patterns), "left_anti" if negate else "left_semi"
    )


def lookup(graph: Graph | DataFrame, patterns: Mapping[int, Pattern]) -> DataFrame:
    """Evaluate independent patterns in one scan, returning the distinct matching triples with their ``pattern_id``."""
    graph = as_graph(graph)
    conditions = {
        pattern_id: _build_pattern_filter(pattern, graph.ns)
        for pattern_id, pattern in patterns.items()
    }
    predicates = [_iris(pattern[1], graph.ns) for pattern in patterns.values()]
    matched_id = explode(
        array(
            *(
                when(condition, pattern_id)
                for pattern_id, condition in conditions.items()
            )
        )
    )
    return (
        graph.rows(None if None in predicates else sum(predicates, []))
        .filter(reduce(operator.or_, conditions.values()))
        .select(matched_id.alias("pattern_id"), *TRIPLE_COLUMNS)
        .dropna(subset="pattern_id")
        .distinct()
    )


def follow_path(
    graph: Graph | DataFrame, steps: Sequence[Position | Inverse]
) -> DataFrame:
    """Traverse a fixed-length property path, returning ``start, end`` and the number of distinct ``paths``.

    Path counts are aggregated by endpoint after each step to avoid enumerating paths. Forward steps fan in to a
    high-degree node and an inverse step fans out from it, so that join is salted across many tasks.
    """
    if not steps:
        raise ValueError("a path needs at least one step")
    graph = as_graph(graph)
    join_keys = ["via", "via_is_iri"]
    path_count = F.sum("paths").alias("paths")
    paths = _match_path_step(graph, steps[0]).selectExpr(
        "via AS start", "end", "end_is_iri", "1L AS paths"
    )
    for index, step in enumerate(steps[1:]):
        frontier = paths.selectExpr(
            "start", "end AS via", "end_is_iri AS via_is_iri", "paths"
        )
        # Before the first aggregation, both sides of the join may be as large as the graph.
        frontier = (
            frontier.groupBy("start", *join_keys).agg(path_count)
            if index
            else never_broadcast(frontier)
        )
        has_forward_step = not all(
            isinstance(prior_step, Inverse) for prior_step in steps[: index + 1]
        )
        if has_forward_step and isinstance(step, Inverse):
            paths = grid_join(
                materialize(frontier),
                materialize(_match_path_step(graph, step)),
                join_keys,
            )
        else:
            paths = skew_join(frontier, _match_path_step(graph, step), join_keys)
    return paths.groupBy("start", "end").agg(path_count)


def _match_path_step(graph: Graph, step: Position | Inverse) -> DataFrame:
    """Return the edges matching one path step, directed from ``via`` to ``end``."""
    predicate = step.predicate if isinstance(step, Inverse) else step
    triples = graph.triples(_iris(predicate, graph.ns)).filter(
        _build_pattern_filter(("?s", predicate, "?o"), graph.ns)
    )
    if isinstance(step, Inverse):
        return triples.selectExpr(
            "o AS via", "o_is_iri AS via_is_iri", "s AS end", "true AS end_is_iri"
        )
    return triples.selectExpr(
        "s AS via", "true AS via_is_iri", "o AS end", "o_is_iri AS end_is_iri"
    )


def _parse_variable(position: Position) -> str | None:
    return (
        position[1:] if isinstance(position, str) and position.startswith("?") else None
    )


def _resolve_constants(position: Position, ns: Namespace) -> list[Iri | Literal]:
    if _parse_variable(position) is not None:
        return []
    alternatives = position if isinstance(position, tuple) else (position,)
    return [
        Iri(ns.term(term)) if isinstance(term, str) else term for term in alternatives
    ]


def _iris(position: Position, ns: Namespace) -> list[str] | None:
    """Return the absolute IRIs to push down as a filter for this position, or None if pushdown is not possible."""
    values = [constant.text for constant in _resolve_constants(position, ns)]
    return (
        values if values and all(ns.term(value) == value for value in values) else None
    )


def _is_iri(column: str) -> Column:
    return col("o_is_iri") if column == "o" else lit(True)


def _build_pattern_filter(pattern: Pattern, ns: Namespace) -> Column:
    """Build a filter that matches the pattern's constants and requires repeated variables to bind the same term."""
    conditions, bindings = [lit(True)], {}
    for column, position in zip(SPO, pattern, strict=True):
        if alternatives := [
            (col(column) == constant.text)
            & (_is_iri(column) == isinstance(constant, Iri))
            for constant in _resolve_constants(position, ns)
        ]:
            conditions.append(reduce(operator.or_, alternatives))
        elif (
            position != ANY
            and (bound_col := bindings.setdefault(position, column)) != column
        ):
            conditions.append((col(column) == col(bound_col)) & _is_iri(column))
    return reduce(operator.and_, conditions)


def _bind_variables(
    graph: Graph, pattern: Pattern, iri_vars: set[str | None], repeats: bool
) -> DataFrame:
    """Bind one pattern's variables. ``iri_vars`` are those used as a subject or predicate in any pattern."""
    _, predicate, obj = pattern
    df = graph.rows(_iris(predicate, graph.ns), _iris(obj, graph.ns)).filter(
        _build_pattern_filter(pattern, graph.ns)
    )
    columns = {
        name: column
        for column, position in zip(SPO, pattern)
        if (name := _parse_variable(position))
    }
    if name := _parse_variable(obj):
        if name in iri_vars:
            df = df.filter("o_is_iri")
        else:
            columns[f"{name}_is_iri"] = "o_is_iri"
    df = df.select(*(col(column).alias(name) for name, column in columns.items()))
    preserves_uniqueness = not any(
        position == ANY or isinstance(position, tuple) for position in pattern
    )
    return df if repeats or (graph.is_set and preserves_uniqueness) else df.distinct()

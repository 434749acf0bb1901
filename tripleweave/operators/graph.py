"""Graph abstractions with pushdown of predicate and class filters."""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, expr, lit, when

from tripleweave.functions.iri import DEFAULT_NS, RDF_TYPE, Namespace
from tripleweave.operators.frames import constant_table, union_all
from tripleweave.operators.mapping import (
    TRIPLE_COLUMNS,
    TRIPLE_SCHEMA,
    Mapping,
    map_keyed_rows,
    map_rows,
)
from tripleweave.sources import Sources


class Graph(ABC):
    """A namespaced collection of triples with columns ``s``, ``p``, ``o`` and ``o_is_iri``."""

    spark: SparkSession
    ns: Namespace
    is_set = False

    @abstractmethod
    def rows(
        self,
        predicates: Collection[str] | None = None,
        classes: Collection[str] | None = None,
    ) -> DataFrame:
        """Return triples matching ``predicates``, keeping duplicates. ``classes`` filters only class assertions.

        Both filters accept local names or absolute IRIs. None disables a filter.
        """

    def triples(self, predicates: Collection[str] | None = None) -> DataFrame:
        """Return the deduplicated result of :meth:`rows`."""
        df = self.rows(predicates)
        return df if self.is_set else df.distinct()

    def counted(self, predicates: Collection[str] | None = None) -> DataFrame:
        """Return distinct triples with their occurrence count in ``copies``."""
        return (
            self.rows(predicates)
            .groupBy(*TRIPLE_COLUMNS)
            .agg(count("*").alias("copies"))
        )

    def possibly_multi_valued(self, predicates: Collection[str]) -> DataFrame:
        """Like :meth:`rows`, but may omit subjects whose properties are known to be single-valued."""
        return self.rows(predicates)

    def links(self, repeats: bool = False) -> DataFrame:
        """Return the edges between nodes, excluding literals and class assertions."""
        triples = (self.rows if repeats else self.triples)(self._link_predicates())
        return triples.filter(col("o_is_iri") & (col("p") != RDF_TYPE))

    def source_bytes(self) -> int:
        """Return the total size of the graph's source files in bytes, or 0 if it has none."""
        return 0

    def with_large_files_spread(self, max_avg_bytes: int) -> "Graph":
        """Return an equivalent graph that rebalances ``keyed`` sources whose files average over ``max_avg_bytes``.

        A single task reads an entire row group, regardless of split size. Keyed rows rarely produce duplicate
        triples, so partial aggregation would hold all of them in that task. Shuffling the rows first is far cheaper.
        """
        return self

    def _link_predicates(self) -> set[str] | None:
        """Return the predicates that can have IRI objects, or None if unknown."""
        return None

    def _of_classes(self, df: DataFrame, classes: Collection[str] | None) -> DataFrame:
        if classes is None:
            return df
        return df.filter(
            (col("p") != RDF_TYPE)
            | ~col("o_is_iri")
            | col("o").isin(self._iris(classes))
        )

    def _iris(self, names: Collection[str] | None) -> list[str] | None:
        return None if names is None else [self.ns.term(name) for name in names]


class TripleTable(Graph):
    """A graph backed by a DataFrame. Set ``is_set`` if its triples are distinct so queries can skip a shuffle."""

    def __init__(
        self, triples: DataFrame, ns: Namespace = DEFAULT_NS, is_set: bool = False
    ):
        self.spark = triples.sparkSession
        self.ns = ns
        self.is_set = is_set
        self._triples = triples.select(*TRIPLE_COLUMNS)

    def rows(
        self,
        predicates: Collection[str] | None = None,
        classes: Collection[str] | None = None,
    ) -> DataFrame:
        df = (
            self._triples
            if predicates is None
            else self._triples.filter(col("p").isin(self._iris(predicates)))
        )
        return self._of_classes(df, classes)


class MappedGraph(Graph):
    """A virtual graph defined by mappings over sources and computed on demand.

    Filtering by predicate prunes unneeded sources and columns, and mappings over the
    same source share one scan.
    """

    def __init__(self, sources: Sources, mappings: Sequence[Mapping]):
        self.spark, self.ns = sources.spark, sources.ns
        self.sources = sources
        self.mappings = tuple(mapping for mapping in mappings if mapping.pairs())

    def rows(
        self,
        predicates: Collection[str] | None = None,
        classes: Collection[str] | None = None,
    ) -> DataFrame:
        pruned_graph = self._narrowed(predicates, classes)
        df = pruned_graph._mapped(tagged=False)
        has_computed_classes = RDF_TYPE in pruned_graph._link_predicates()
        return self._of_classes(df, classes) if has_computed_classes else df

    def triples(self, predicates: Collection[str] | None = None) -> DataFrame:
        return self.counted(predicates).drop("copies")

    def counted(
        self, predicates: Collection[str] | None = None, tagged: bool = False
    ) -> DataFrame:
        """Return distinct triples with their occurrence count in ``copies``, per ``mapping`` if ``tagged``."""
        pruned_graph = self._narrowed(predicates)
        pruned_graph.require_columns()
        keyed, others = pruned_graph._split_keyed()
        dfs = [
            map_keyed_rows(mapping.read(self.sources), mapping, self.ns, tagged=tagged)
            for mapping in keyed
        ]
        if others or not keyed:
            df = MappedGraph(self.sources, others)._mapped(tagged)
            dfs.append(df.groupBy(*df.columns).agg(expr("count(*) AS copies")))
        return union_all(dfs)

    def possibly_multi_valued(self, predicates: Collection[str]) -> DataFrame:
        keyed, others = self._narrowed(predicates)._split_keyed()
        colliding = [
            replace(mapping, where=mapping.condition() & mapping.may_share_subject())
            for mapping in keyed
        ]
        return MappedGraph(self.sources, colliding + others).rows()

    def source_bytes(self) -> int:
        source_names = {
            mapping.source
            for mapping in self.mappings
            if isinstance(mapping.source, str)
        }
        return sum(map(self.sources.file_bytes, source_names))

    def with_large_files_spread(self, max_avg_bytes: int) -> "MappedGraph":
        updated_mappings = []
        for df, mappings in self.scans():
            all_keyed = all(mapping.keyed for mapping in mappings)
            if all_keyed and MappedGraph(
                self.sources, mappings
            ).source_bytes() > max_avg_bytes * len(df.inputFiles()):
                # Hashing co-locates duplicate rows, and AQE splits any partition that becomes skewed as a result.
                df = df.withColumn("_key", F.hash(*mappings[0].subject.inputs)).hint(
                    "rebalance", "_key"
                )
                mappings = [mapping.over(df) for mapping in mappings]
            updated_mappings += mappings
        return MappedGraph(self.sources, updated_mappings)

    def scans(self) -> list[tuple[DataFrame, list[Mapping]]]:
        """Return each input DataFrame with the mappings that share its scan."""
        self.require_columns()
        mappings_by_scan = defaultdict(list)
        for mapping in self.mappings:
            mappings_by_scan[mapping.source, mapping.derive, mapping.distinct].append(
                mapping
            )
        return [
            (mappings[0].read(self.sources), mappings)
            for mappings in mappings_by_scan.values()
        ]

    def require_columns(self) -> None:
        """Validate that all mapped columns and nested fields exist, raising an error that lists every missing one."""
        fields_by_source = defaultdict(set)
        for mapping in self.mappings:
            if isinstance(mapping.source, str):
                fields_by_source[mapping.source] |= mapping.fields
        self.sources.require(fields_by_source)

    def create_views(self) -> None:
        """Register each mapping's triples as a temporary view named after the mapping."""
        for name in {mapping.name for mapping in self.mappings}:
            view_mappings = [
                mapping for mapping in self.mappings if mapping.name == name
            ]
            MappedGraph(self.sources, view_mappings).rows().createOrReplaceTempView(
                name
            )

    def _link_predicates(self) -> set[str]:
        return {
            name
            for mapping in self.mappings
            for name, term in mapping.properties
            if term.is_iri
        }

    def _narrowed(
        self, predicates: Collection[str] | None, classes: Collection[str] | None = None
    ) -> "MappedGraph":
        predicates, classes = self._iris(predicates), self._iris(classes)
        return MappedGraph(
            self.sources, [m.only(self.ns, predicates, classes) for m in self.mappings]
        )

    def _split_keyed(self) -> tuple[list[Mapping], list[Mapping]]:
        """Split the mappings into keyed ones that overlap no other mapping, and the rest."""
        keyed = [
            mapping
            for mapping in self.mappings
            if mapping.keyed
            and sum(mapping.overlaps(other, self.ns) for other in self.mappings) == 1
        ]
        return keyed, [mapping for mapping in self.mappings if mapping not in keyed]

    def _mapped(self, tagged: bool) -> DataFrame:
        if not self.mappings:
            return constant_table(
                self.spark,
                [],
                f"{TRIPLE_SCHEMA}, mapping string" if tagged else TRIPLE_SCHEMA,
            )
        dfs = []
        for source_df, mappings in self.scans():
            triples = map_rows(source_df, mappings, self.ns, tagged=tagged)
            dfs.append(triples.distinct() if mappings[0].distinct else triples)
        return union_all(dfs)


def as_graph(graph: Graph | DataFrame) -> Graph:
    """Wrap a DataFrame of triples in a :class:`TripleTable`, or return an existing graph unchanged."""
    return graph if isinstance(graph, Graph) else TripleTable(graph)


def graph_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two triple tables, returning the changes with ``change_kind`` set to ``added`` or ``removed``.

    A single aggregation deduplicates and compares both tables.
    """
    combined = old.select(*TRIPLE_COLUMNS, lit(False).alias("in_new")).union(
        new.select(*TRIPLE_COLUMNS, lit(True))
    )
    return (
        combined.groupBy(*TRIPLE_COLUMNS)
        .agg(bool_and("in_new").alias("only_new"), bool_or("in_new").alias("in_new"))
        .filter("only_new OR NOT in_new")
        .select(
            *TRIPLE_COLUMNS,
            when(col("in_new"), "added").otherwise("removed").alias("change_kind"),
        )
    )

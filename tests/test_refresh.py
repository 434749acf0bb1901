from tests.platforms import lineage_row, write_sources
from tests.support import assert_same_rows
from tripleweave.operators.mapping import TRIPLE_COLUMNS
from tripleweave.plans.build.refresh import RefreshableGraph
from tripleweave.sources import open_sources


def test_read_deduplicates_only_candidate_duplicate_triples(
    spark, tmp_path, monkeypatch
):
    graph = RefreshableGraph(spark, str(tmp_path / "graph"))
    for label, table_ids in (("first", range(100)), ("second", range(98, 120))):
        reads = [
            lineage_row(f"t{table_id}", entity_metadata={"notebook_id": "n"})
            for table_id in table_ids
        ]
        graph.merge(
            open_sources(spark, write_sources(tmp_path / label, table_lineage=reads)),
            label,
        )
    dataframe_cls = type(spark.range(0))
    input_row_counts = []
    original_group_by = dataframe_cls.groupBy

    def spy_group_by(df, *keys):
        if keys == tuple(TRIPLE_COLUMNS):
            input_row_counts.append(df.count())
        return original_group_by(df, *keys)

    monkeypatch.setattr(dataframe_cls, "groupBy", spy_group_by)
    assert_same_rows(
        graph.read().select("added_by"), [("first",)] * 100 + [("second",)] * 20
    )
    assert 4 <= sum(input_row_counts) < 10

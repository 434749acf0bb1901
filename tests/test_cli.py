import pytest

from tests.support import assert_matches_sql
from tripleweave.cli import main, parse_arguments, run_job
from tripleweave.jobs import JOBS


def run(spark, *args):
    return run_job(spark, parse_arguments(["run", *map(str, args)]))


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_build_and_query_stored_graph(spark, small, tmp_path):
    run(
        spark,
        "build_graph",
        "--sources",
        small,
        "--output",
        tmp_path,
        "--set",
        "table",
        "from_cli",
    )
    run(
        spark,
        "tables_per_catalog",
        "--graph",
        "from_cli",
        "--output",
        tmp_path,
        "--save",
        "catalog_sizes",
    )
    assert_matches_sql(spark.table("catalog_sizes"), small, "tables_per_catalog")
    assert_matches_sql(
        run(spark, "unread_tables", "--graph", tmp_path / "from_cli"),
        small,
        "unread_tables",
    )


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["build_graph"], "needs --output"),
        (["map_tables", "--graph", "triples"], "cannot run on --graph"),
        (["search_names", "--set", "colour", "red"], "no parameter colour"),
    ],
)
def test_invalid_arguments_are_reported_before_session_starts(
    capsys, arguments, message
):
    with pytest.raises(SystemExit):
        parse_arguments(["run", *arguments])
    assert message in capsys.readouterr().err

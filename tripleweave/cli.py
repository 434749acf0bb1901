"""Command-line interface for listing and running jobs."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripleweave.functions.iri import DEFAULT_NS, Namespace
from tripleweave.jobs import JOBS
from tripleweave.operators.graph import TripleTable
from tripleweave.plans.inputs import GraphInput
from tripleweave.session import build_session
from tripleweave.sources import Sources
from tripleweave.storage.scratch import scratch_scope
from tripleweave.storage.tables import read_table, save_table
from tripleweave.streaming.runner import StreamOptions


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}".replace("``", ""))
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tripleweave").setLevel(logging.INFO)
    with scratch_scope():
        run_job(build_session(), args).show(truncate=100)


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse the arguments and validate them against the job's signature before a Spark session is started."""
    parser = argparse.ArgumentParser(
        prog="tripleweave", description="Jobs over a graph of platform metadata."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run = subparsers.add_parser(
        "run", help="run a job and show the first rows of its result"
    )
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--sources",
        metavar="FOLDER",
        help="folder of <source>.<format>; default: catalog tables",
    )
    run.add_argument("--format", default="parquet", help="file format of --sources")
    pair_options = {"action": "append", "nargs": 2, "default": []}
    run.add_argument(
        "--source-table",
        metavar=("SOURCE", "TABLE"),
        help="read one source from a table",
        **pair_options,
    )
    run.add_argument(
        "--graph",
        metavar="TABLE",
        help="query a stored graph, by name or folder, instead of the sources",
    )
    run.add_argument(
        "--namespace", default=DEFAULT_NS.base, help="the graph's base IRI"
    )
    run.add_argument(
        "--output",
        metavar="FOLDER",
        help="shared folder for everything that the job stores",
    )
    run.add_argument(
        "--save",
        metavar="TABLE",
        help="store the job's result as this table under --output",
    )
    run.add_argument(
        "--set",
        metavar=("PARAMETER", "VALUE"),
        help="a job parameter, as text or JSON",
        **pair_options,
    )

    args = parser.parse_args(argv)
    if args.command == "run":
        parameters = inspect.signature(JOBS[args.job]).parameters
        if unknown := [
            name for name, _ in args.set if name not in list(parameters)[2:]
        ]:
            run.error(f"{args.job} has no parameter {', '.join(unknown)}")
        if not args.output and (args.save or "output" in parameters):
            run.error("this run stores tables, so it needs --output")
        if args.graph and parameters["source"].annotation != GraphInput:
            run.error(
                f"{args.job} reads the sources themselves and cannot run on --graph"
            )
    return args


def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the job specified by the parsed command-line arguments."""
    job = JOBS[args.job]
    ns = Namespace(args.namespace)
    if args.graph:
        source = TripleTable(read_table(spark, args.graph), ns)
    elif args.sources:
        source = Sources.from_folder(spark, args.sources, args.format, ns)
        source = source.replace(**dict(args.source_table))
    else:
        source = Sources(spark, dict(args.source_table), ns)

    parameters = inspect.signature(job).parameters
    job_kwargs = {
        name: _parse_value(text, parameters[name].default) for name, text in args.set
    }
    if "output" in parameters:
        job_kwargs["output"] = args.output
    result_df = job(spark, source, **job_kwargs)
    if args.save:
        return save_table(
            result_df, args.save, args.output, f"The result of {args.job}"
        )
    return result_df


def _parse_value(text: str, default: object) -> object:
    if isinstance(default, str):
        return text
    return (
        StreamOptions(**json.loads(text))
        if isinstance(default, StreamOptions)
        else json.loads(text)
    )

"""Command-line interface. Run with ``python -m framelens``, or ``spark-submit`` on a cluster."""

import argparse
import inspect
import textwrap
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from framelens.models.saved import ModelSet
from framelens.plans.extra_columns import ingest_with_extra_columns
from framelens.plans.ingest import ingest_exports
from framelens.plans.settings import DEFAULTS
from framelens.plans.study import run_goal_study
from framelens.queries.catalog import named_queries, stores_results
from framelens.session import build_session
from framelens.sources.results import ResultFolder
from framelens.streaming.exports import ExportLoader
from framelens.streaming.feeds import read_frame_stream, read_verdict_stream
from framelens.streaming.frames import MatchMinutesJob, frame_features, goal_scores
from framelens.streaming.job import StreamJob
from framelens.streaming.verdicts import ClassDistributionJob, ConfusionMatricesJob

STREAMS = ("exports", "features", "scores", "minutes", "classes", "confusion")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in named_queries().items():
            summary, _, details = inspect.getdoc(query).partition("\n")
            print(f"{name}: {summary}{textwrap.indent(details, '    ')}\n")
        return
    args.run(build_session(args.master, dict(args.conf)), args).show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="framelens")
    parser.add_argument("--master", help="a Spark master, such as local[8]")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="KEY=VALUE",
        help="a Spark setting; may be repeated",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe the named queries")

    def add_command(
        name: str, handler, choices: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        if choices:
            subparser.add_argument("name", choices=choices, metavar="name")
        subparser.add_argument("input", help="the folder to read")
        subparser.add_argument("output", help="the folder to write results to")
        subparser.set_defaults(run=handler)
        return subparser

    study = add_command("study", _run_study_command)
    study.add_argument("--seed", type=int, default=DEFAULTS.seed)
    study.add_argument(
        "--sample-size", type=int, help="study a stratified sample of this size"
    )
    ingest = add_command("ingest", _run_ingest_command)
    ingest.add_argument(
        "--extra-columns", action="store_true", help="keep and type all columns"
    )
    add_command("query", _run_query_command, list(named_queries()))
    stream = add_command("stream", _run_stream_command, STREAMS)
    stream.add_argument(
        "--every", help="keep running, one batch per interval such as '1 minute'"
    )
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _run_study_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the full study on a folder of CSV exports."""
    return run_goal_study(spark, args.input, args.output, args.seed, args.sample_size)


def _run_ingest_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a folder of CSV exports into a typed table and a quarantine table."""
    output = ResultFolder(spark, args.output)
    if args.extra_columns:
        return ingest_with_extra_columns(args.input, output).columns
    return ingest_exports(args.input, output).ledger


def _run_query_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on a folder of tables and save its result under that name."""
    query = named_queries()[args.name]
    options = {"output_dir": args.output} if stores_results(query) else {}
    return ResultFolder(spark, args.output).write(
        args.name, query(spark, args.input, **options)
    )


def _run_stream_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Start or resume a stream: exports, features, scores, minutes, classes or confusion."""
    job = _create_stream_job(args.name, args.input, ResultFolder(spark, args.output))
    job.start(args.every).awaitTermination()
    return job.result()


def _create_stream_job(name: str, input_dir: str, output: ResultFolder) -> StreamJob:
    spark = output.spark
    if name == "exports":
        return ExportLoader(input_dir, output)
    if name == "classes":
        return ClassDistributionJob(read_verdict_stream(spark, input_dir), output)
    frames = read_frame_stream(spark, input_dir)
    if name == "features":
        return frame_features(frames, output)
    if name == "minutes":
        return MatchMinutesJob(frames, output)
    models = ModelSet.load(spark, input_dir)
    if name == "scores":
        return goal_scores(frames, models, output)
    return ConfusionMatricesJob(
        frames, read_verdict_stream(spark, input_dir), models, output
    )

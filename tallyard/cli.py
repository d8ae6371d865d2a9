"""Run Spark jobs that load, maintain and analyse the data of an online shop."""

from __future__ import annotations

import inspect
import logging
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tallyard.jobs import JOBS_BY_CATEGORY, JOBS, MERGE_JOBS, STREAMING_JOBS
from tallyard.loads.compaction import compact_hits, compact_loaded_hits
from tallyard.loads.derived_erasure import erase_from_derived_tables
from tallyard.loads.export import publish_orders
from tallyard.loads.hits import load_hits
from tallyard.session import create_cluster_session, create_local_session
from tallyard.sources.store import Store, apply_batch_once
from tallyard.sources.tables import SCHEMAS
from tallyard.streaming.runner import create_file_stream_reader, monitor_query

# Maps each parameter type to its CLI argument parser. A DataFrame is passed as the path to a Parquet table.
ARG_TYPE_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    DataFrame: str,
}
INPUT_FORMATS = ("parquet", "orc", "json")
OUTPUT_FORMATS = (*INPUT_FORMATS, "csv")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command using the given SparkSession or a new one."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _list_jobs()
    else:
        args.action(spark or _create_session(args), args)


def run_jobs_cli(
    jobs: Iterable[Callable],
    prog: str,
    description: str,
    argv: Sequence[str] | None,
    spark: SparkSession | None,
) -> None:
    """Run a CLI like the `run` subcommand for custom jobs with the signature `(spark, data_dir, ...)`."""
    parser = _build_session_parser(prog, description)
    _add_job_subparsers(parser, jobs)
    args = parser.parse_args(argv)
    _run(spark or _create_session(args), args)


def _build_session_parser(prog: str, description: str) -> ArgumentParser:
    parser = ArgumentParser(prog=prog, description=description)
    parser.add_argument(
        "--local",
        action="store_true",
        help="run on this machine's cores instead of a cluster",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        help="a Spark setting, as NAME=VALUE",
    )
    return parser


def _create_session(args: Namespace) -> SparkSession:
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyard").setLevel(logging.INFO)
    settings = dict(args.conf)
    return (
        create_local_session(settings=settings)
        if args.local
        else create_cluster_session(settings)
    )


def _build_parser() -> ArgumentParser:
    parser = _build_session_parser("tallyard", __doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, action: Callable, summary: str) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        return subparser

    subparsers.add_parser("list", help="List the jobs that `run` takes.")

    _add_job_subparsers(
        add_command("run", _run, "Run a job on a folder of input tables."),
        JOBS.values(),
    )
    _add_job_arguments(
        add_command("load-hits", _run, "Load new JSON files of web hits."), load_hits
    )
    _add_output_arguments(
        _add_job_arguments(
            add_command("compact-hits", _run, "Compact a table of web hits."),
            compact_hits,
        )
    )
    _add_job_arguments(
        add_command("compact-loaded-hits", _run, "Compact what load-hits has stored."),
        compact_loaded_hits,
    )
    _add_output_arguments(
        _add_job_arguments(
            add_command("export-orders", _run, "Publish the orders as CSV."),
            publish_orders,
        )
    )
    erase_parser = add_command(
        "erase",
        _run,
        "Erase accounts from stored order facts, account history and hits.",
    )
    _add_output_arguments(_add_job_arguments(erase_parser, erase_from_derived_tables))

    merge_parser = add_command(
        "merge", _merge, "Merge one batch of a feed into stored tables."
    )
    merge_parser.add_argument("table", choices=MERGE_JOBS)
    merge_parser.add_argument("batch", help="the batch's file or folder")
    merge_parser.add_argument("out_dir")
    merge_parser.add_argument(
        "--name",
        help="a batch whose name has been merged before is skipped; default: its path",
    )
    merge_parser.add_argument("--format", choices=INPUT_FORMATS, default="parquet")

    stream_commands = add_command(
        "stream", _stream, "Run a streaming job on the files that arrive in a folder."
    )
    stream_commands = stream_commands.add_subparsers(required=True, metavar="JOB")
    for name, (job, feed) in STREAMING_JOBS.items():
        stream_parser = stream_commands.add_parser(name, help=_get_job_summary(job))
        stream_parser.set_defaults(feed=feed)
        stream_parser.add_argument(
            "in_dir", help=f"the folder in which files of {feed} arrive"
        )
        stream_parser.add_argument("--format", choices=INPUT_FORMATS, default="parquet")
        stream_parser.add_argument("--files-per-batch", type=int)
        stream_parser.add_argument(
            "--every",
            help="keep running at this pace, such as '1 minute', instead of catching up",
        )
        _add_job_arguments(stream_parser, job)

    show_parser = _add_output_arguments(
        add_command("show", _show, "List the tables of an output folder, or read one.")
    )
    show_parser.add_argument("out_dir")
    show_parser.add_argument("table", nargs="?")
    add_command(
        "unused", _unused, "List what may be deleted from an output folder."
    ).add_argument("out_dir")
    return parser


def _add_job_subparsers(parser: ArgumentParser, jobs: Iterable[Callable]) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        _add_output_arguments(
            _add_job_arguments(
                subparsers.add_parser(
                    job.__name__, help=_get_job_summary(job).replace("%", "%%")
                ),
                job,
            )
        )


def _add_job_arguments(parser: ArgumentParser, job: Callable) -> ArgumentParser:
    """Add the job's parameters to the parser: positional if they have no default, options otherwise.

    `--out-dir` is required because jobs otherwise write to scratch space, which is discarded when the command exits.
    """
    parser.description, parser.formatter_class = (
        inspect.getdoc(job),
        RawDescriptionHelpFormatter,
    )
    parser.set_defaults(job=job)
    for parameter in _get_job_parameters(job):
        type_hint = parameter.annotation
        type_parser = ARG_TYPE_PARSERS[(get_args(type_hint) or [type_hint])[0]]
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, type=type_parser)
        else:
            parser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=type_parser,
                nargs="+" if get_origin(type_hint) is Sequence else None,
                default=parameter.default,
                required=parameter.name == "out_dir",
                help=(
                    "where the job keeps its tables"
                    if parameter.name == "out_dir"
                    else "default: %(default)s"
                ),
            )
    return parser


def _add_output_arguments(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to a new folder instead of showing its start",
    )
    parser.add_argument(
        "--format",
        choices=OUTPUT_FORMATS,
        default="parquet",
        help="the format for --save",
    )
    return parser


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the job's parameters except the first, which is the SparkSession or streaming DataFrame."""
    return list(inspect.signature(job, eval_str=True).parameters.values())[1:]


def _build_job_kwargs(spark: SparkSession, args: Namespace) -> dict[str, object]:
    kwargs = {}
    for parameter in _get_job_parameters(args.job):
        value = getattr(args, parameter.name)
        kwargs[parameter.name] = (
            spark.read.parquet(value) if parameter.annotation is DataFrame else value
        )
    return kwargs


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).partition("\n")[0]


def _list_jobs() -> None:
    for category, jobs in JOBS_BY_CATEGORY.items():
        print(category)
        for job in jobs:
            print(f"  {job.__name__:26}{_get_job_summary(job)}")


def _run(spark: SparkSession, args: Namespace) -> None:
    result_df = args.job(spark, **_build_job_kwargs(spark, args))
    if result_df is not None:
        _output_result(result_df, args)


def _merge(spark: SparkSession, args: Namespace) -> None:
    merge_fn, feed = MERGE_JOBS[args.table]
    batch_df = spark.read.schema(SCHEMAS[feed]).load(
        args.batch, args.format, mode="FAILFAST"
    )
    print(
        "merged"
        if apply_batch_once(merge_fn, batch_df, args.out_dir, args.name or args.batch)
        else "merged before"
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    stream_df = create_file_stream_reader(
        spark, SCHEMAS[args.feed], args.files_per_batch
    ).load(args.in_dir, args.format, mode="FAILFAST")
    job = args.job(stream_df, **_build_job_kwargs(spark, args))
    if args.every:
        monitor_query(job.start(args.every))
    else:
        job.drain()


def _show(spark: SparkSession, args: Namespace) -> None:
    store = Store(spark, args.out_dir)
    if args.table:
        _output_result(store.read(args.table), args)
    else:
        print(
            *store.tables,
            *(f"{name}: {note}" for name, note in store.notes.items()),
            sep="\n",
        )


def _unused(spark: SparkSession, args: Namespace) -> None:
    for folder in Store(spark, args.out_dir).unused_folders():
        print(folder)


def _output_result(result_df: DataFrame, args: Namespace) -> None:
    if args.save:
        result_df.write.options(header=True, escape='"').save(args.save, args.format)
    else:
        result_df.show(truncate=40)

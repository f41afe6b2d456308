"""The command line: list or run jobs, build, fill a source folder, or manage its tables."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from capweave.functions.dates import as_date
from capweave.plans.build.steps import build_report, run_build
from capweave.plans.catalog import get_all_jobs
from capweave.plans.extracts.pull import (
    ACCOUNT_SOURCES,
    INDEX_SOURCES,
    Pull,
    pull_sources,
)
from capweave.plans.inputs import EXTRACT_END, EXTRACT_START, INDEX_START
from capweave.securities.layout import bucket_sources
from capweave.session import create_session
from capweave.sources.database import Database
from capweave.sources.imports import import_file
from capweave.sources.schemas import SOURCES
from capweave.sources.tables import obsolete_folders, restore_table, table_versions


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI with ``argv``, defaulting to the process's command-line arguments."""
    run_command(_create_parser(), argv)


def create_job_parser(
    program: str, description: str, jobs: Mapping[str, Callable[..., DataFrame]]
) -> tuple[argparse.ArgumentParser, Any]:
    """Return a parser with ``list`` and ``run`` subcommands for ``jobs``, and its subparsers."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    parser.set_defaults(jobs=jobs)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="describe all jobs").set_defaults(
        command=_list_jobs
    )

    run_parser = subparsers.add_parser(
        "run", parents=[_create_common_parser()], help="run one job"
    )
    run_parser.add_argument("job", choices=list(jobs), metavar="JOB")
    run_parser.add_argument(
        "--set", help="a setting of the job", **_assignment_option_kwargs()
    )
    run_parser.add_argument(
        "--output", help="new Parquet table for the result; else its top is shown"
    )
    run_parser.set_defaults(command=_run_job)
    return parser, subparsers


def run_command(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    """Configure logging, parse ``argv`` and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("capweave").setLevel(logging.INFO)
    arguments = parser.parse_args(argv)
    arguments.command(arguments)


def _list_jobs(arguments: argparse.Namespace) -> None:
    for name, job in arguments.jobs.items():
        print(f"{name}\n    {inspect.getdoc(job).splitlines()[0]}")
        settings = list(inspect.signature(job).parameters)[2:]
        if settings:
            print(f"    settings: {', '.join(settings)}")


def _run_job(arguments: argparse.Namespace) -> None:
    job = arguments.jobs[arguments.job]
    settings = dict(arguments.set)
    unknown_settings = set(settings) - set(list(inspect.signature(job).parameters)[2:])
    if unknown_settings:
        raise SystemExit(
            f"{arguments.job} has no setting {', '.join(sorted(unknown_settings))}"
        )
    result = job(create_session(arguments.master), arguments.source, **settings)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def _run_build(arguments: argparse.Namespace) -> None:
    spark = create_session(arguments.master)
    date_bounds = arguments.start, arguments.end, arguments.index_start
    run_build(spark, arguments.source, arguments.data, *date_bounds)
    build_report(spark, arguments.data).show(truncate=False)


def _run_pull(arguments: argparse.Namespace) -> None:
    options = json.loads(arguments.connection.read_text(encoding="utf-8"))
    database = Database(create_session(arguments.master), options.pop("url"), options)
    known_sources = INDEX_SOURCES | ACCOUNT_SOURCES
    pulls = {name: known_sources.get(name, Pull()) for name in arguments.only}
    pulls |= {name: Pull(**fields) for name, fields in arguments.fetch}
    date_bounds = arguments.start, arguments.end
    pull_sources(database, arguments.source, *date_bounds, dict(arguments.table), pulls)


def _run_import(arguments: argparse.Namespace) -> None:
    import_file(
        create_session(arguments.master),
        arguments.file,
        arguments.table,
        arguments.source,
    )


def _run_bucket(arguments: argparse.Namespace) -> None:
    spark = create_session(arguments.master)
    for name in bucket_sources(spark, arguments.source, buckets=arguments.buckets):
        print(f"bucketed\t{name}")


def _list_versions(arguments: argparse.Namespace) -> None:
    table_args = create_session(arguments.master), arguments.source, arguments.table
    if arguments.restore is not None:
        restore_table(*table_args, arguments.restore)
    versions = table_versions(*table_args)
    for version, metadata in enumerate(versions):
        print(f"{version}\t{versions.folder(metadata['folder'])}")
    for path in obsolete_folders(*table_args, arguments.keep):
        print(f"obsolete\t{path}")


def _parse_assignment(text: str) -> tuple[str, Any]:
    """Parse ``name=value``, decoding the value as JSON and falling back to the raw string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _assignment_option_kwargs() -> dict[str, Any]:
    return {
        "type": _parse_assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }


def _create_common_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("--source", required=True, help="folder of the source tables")
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    return parser


def _create_parser() -> argparse.ArgumentParser:
    common_parser = _create_common_parser()
    assignment_kwargs = _assignment_option_kwargs()
    date_range_parser = argparse.ArgumentParser(add_help=False)
    date_range_parser.add_argument(
        "--start", type=as_date, default=EXTRACT_START, help="first day"
    )
    date_range_parser.add_argument(
        "--end", type=as_date, default=EXTRACT_END, help="last day"
    )
    parser, subparsers = create_job_parser("capweave", __doc__, get_all_jobs())

    build_parser = subparsers.add_parser(
        "build",
        parents=[common_parser, date_range_parser],
        help="run or resume the build",
    )
    build_parser.add_argument(
        "--data", required=True, help="folder of the built tables"
    )
    build_parser.add_argument(
        "--index-start", type=as_date, default=INDEX_START, help="first index day"
    )
    build_parser.set_defaults(command=_run_build)

    pull_parser = subparsers.add_parser(
        "pull",
        parents=[common_parser, date_range_parser],
        help="fill the source folder",
    )
    pull_parser.add_argument(
        "--connection",
        type=Path,
        required=True,
        help="JSON file with url and other JDBC options",
    )
    pull_parser.add_argument(
        "--table", help="a source's name in the database", **assignment_kwargs
    )
    pull_parser.add_argument(
        "--only", nargs="+", default=[], help="tables to pull instead of the build's"
    )
    pull_parser.add_argument(
        "--fetch",
        help="a table, with its query or columns as JSON",
        **assignment_kwargs,
    )
    pull_parser.set_defaults(command=_run_pull)

    import_parser = subparsers.add_parser(
        "import", parents=[common_parser], help="store a Parquet file as a source"
    )
    import_parser.add_argument("table", choices=list(SOURCES), metavar="TABLE")
    import_parser.add_argument(
        "file", help="Parquet file or folder, in which NaN means missing"
    )
    import_parser.set_defaults(command=_run_import)

    bucket_parser = subparsers.add_parser(
        "bucket", parents=[common_parser], help="lay the sources out by security"
    )
    bucket_parser.add_argument(
        "--buckets", type=int, help="how many; by default to suit the prices' size"
    )
    bucket_parser.set_defaults(command=_run_bucket)

    versions_parser = subparsers.add_parser(
        "versions", parents=[common_parser], help="list a table's versions"
    )
    versions_parser.add_argument("table", metavar="TABLE")
    versions_parser.add_argument(
        "--restore", type=int, help="first make this version the latest again"
    )
    versions_parser.add_argument(
        "--keep", type=int, default=1, help="versions that are not obsolete"
    )
    versions_parser.set_defaults(command=_list_versions)
    return parser

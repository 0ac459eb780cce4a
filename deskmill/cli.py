"""Command-line interface: run a warehouse job, or run a query and save or display its results."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import NoneType
from typing import get_args

from pyspark.sql import SparkSession

from deskmill import catalog
from deskmill.session import build_session
from deskmill.sources.landing import Landing
from deskmill.tables.warehouse import Warehouse

_ARG_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    int: int,
    str: str,
}
_STORAGE_FACTORIES = {"landing": Landing, "warehouse": Warehouse}


def _add_subcommand(subparsers, function: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    subparser = subparsers.add_parser(
        function.__name__, help=description.splitlines()[0], description=description
    )
    subparser.set_defaults(function=function)
    return subparser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI option named after each job parameter."""
    for name, parameter in inspect.signature(job).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        (arg_type,) = set(get_args(parameter.annotation) or [parameter.annotation]) - {
            NoneType
        }
        if name in _STORAGE_FACTORIES:
            parser.add_argument(flag, required=True, metavar="FOLDER")
        elif arg_type is bool:
            parser.add_argument(flag, action="store_true")
        else:
            required = parameter.default is parameter.empty
            parser.add_argument(
                flag,
                type=_ARG_PARSERS[arg_type],
                required=required,
                default=parameter.default,
                metavar=arg_type.__name__.upper(),
            )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and query, using their docstrings as help text."""
    parser = argparse.ArgumentParser(prog="deskmill", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    subparsers = parser.add_subparsers(dest="kind", required=True)
    job_parsers = subparsers.add_parser(
        "job", help="load or rebuild stored tables"
    ).add_subparsers(required=True, metavar="JOB")
    for job in catalog.jobs().values():
        _add_job_arguments(_add_subcommand(job_parsers, job), job)
    query_parsers = subparsers.add_parser(
        "query", help="compute a report"
    ).add_subparsers(required=True, metavar="QUERY")
    for query in catalog.queries().values():
        subparser = _add_subcommand(query_parsers, query)
        subparser.add_argument("--landing", required=True, metavar="FOLDER")
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            help="a new Parquet folder; otherwise some rows are shown",
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job and print its report as JSON, or run a query and write or show its rows."""
    if args.kind == "job":
        job_kwargs = {
            name: getattr(args, name)
            for name in inspect.signature(args.function).parameters
        }
        storage_kwargs = {
            name: _STORAGE_FACTORIES[name](spark, job_kwargs[name])
            for name in catalog.get_positional_params(args.function)
        }
        print(
            json.dumps(
                args.function(**job_kwargs | storage_kwargs),
                indent=2,
                default=str,
                ensure_ascii=False,
            )
        )
    elif args.output:
        args.function(spark, args.landing).write.parquet(args.output)
    else:
        args.function(spark, args.landing).show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("deskmill").setLevel(logging.INFO)
    run(build_session(args.master), args)

"""Command-line interface to load, validate and query a warehouse, or run a built-in query on a folder of extracts."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from starloom.cli import commands
from starloom.cli.listings import REPORTS, STREAMS, discover_queries
from starloom.jobs.load_log import LoadError
from starloom.session import build_session
from starloom.sources.snapshots import NotStoredError

logger = logging.getLogger("starloom")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a load or check failed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
        return 0
    try:
        return (
            args.handler(spark or build_session(args.master, dict(args.conf)), args)
            or 0
        )
    except LoadError:
        # The load job has already logged the error.
        return 1
    except NotStoredError as error:
        logger.error("%s", error)
        return 1


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting as KEY=VALUE",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    warehouse, source, load_time, silver, star, output = [
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    ]
    warehouse.add_argument("--warehouse", required=True, help="the warehouse's folder")
    warehouse.add_argument(
        "--schema-prefix",
        default="",
        help="put before bronze, silver and gold in the catalog",
    )
    source.add_argument("--source", required=True, help="the folder of a delivery")
    load_time.add_argument(
        "--loaded-at",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="by default now",
    )
    silver.add_argument(
        "--forgiving",
        action="store_true",
        help="set aside sales lines that would fail the load",
    )
    star.add_argument(
        "--star",
        choices=commands.STAR_KINDS,
        default="derived",
        help="by default it is derived from silver",
    )
    output.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet; else its first rows are shown",
    )

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        return subparser

    add_command("create-layers", commands.create_layers, warehouse)
    add_command("load-bronze", commands.load_bronze, warehouse, source)
    add_command("load-silver", commands.load_silver, warehouse, load_time, silver)
    add_command("refresh", commands.refresh, warehouse, source, load_time, silver)
    add_command("export", commands.export, warehouse)
    add_command("seed", commands.seed, warehouse, load_time)

    merge = add_command("merge", commands.merge, warehouse, source)
    merge.add_argument(
        "--delivery",
        help="the sender's id for it; without one, a repeat is recognized by its rows",
    )

    stream = add_command("stream", commands.stream, warehouse, star, output)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="the folder in which raw Parquet files arrive"
    )
    stream.add_argument(
        "--interval",
        help='such as "1 minute"; without it, take in what has arrived and stop',
    )

    add_command("check", commands.check, warehouse, star, output)
    add_command("log", commands.log, warehouse, output)
    add_command("compact", commands.compact, warehouse).add_argument(
        "name", choices=["incremental", *STREAMS]
    )
    add_command("superseded", commands.superseded, warehouse).add_argument(
        "--keep-versions", type=int, default=2
    )
    add_command("sql", commands.sql, warehouse, output).add_argument("statement")

    erase = add_command("erase", commands.erase, warehouse, load_time, silver)
    erase.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        required=True,
        help="who was active from this day on stays",
    )

    report = add_command("report", commands.report, warehouse, star, output)
    report.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    report.add_argument(
        "--today",
        type=date.fromisoformat,
        default=date.today(),
        help="also the cutoff of a model",
    )

    run = add_command("run", commands.run, output)
    run.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the list command"
    )
    run.add_argument("--extracts", required=True, help="the folder of Parquet extracts")
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser

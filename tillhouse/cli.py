"""CLI entry point. Exits with 0 on success, 1 on job or audit failure and 2 on usage errors."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from tillhouse import commands
from tillhouse.counting import log
from tillhouse.plans.build import StageFailed
from tillhouse.registry import all_queries, summary
from tillhouse.scratch import scratch_scope
from tillhouse.session import build_session
from tillhouse.sources.catalog import TableOwnershipError
from tillhouse.sources.catalog_warehouse import LAYERS
from tillhouse.sources.warehouse import TableNotReady

_OPTION_TYPES = {
    date: date.fromisoformat,
    date | None: date.fromisoformat,
    datetime: datetime.fromisoformat,
    int: int,
    str | None: str,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, creating a Spark session if none is given."""
    parser = _build_parser(datetime.now(UTC))
    args = parser.parse_args(argv)
    if (
        "stage" in args
        and (args.first or args.last)
        and args.stage not in commands.CLEANING_STAGES
    ):
        parser.error("only the silver stages take a range of dates")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        with scratch_scope():
            args.command(spark or build_session(), args)
    except StageFailed as exc:
        log.error("%s: %s", exc, exc.__cause__)
        return 1
    except (commands.AuditFailed, TableOwnershipError, TableNotReady) as exc:
        log.error("%s", exc)
        return 1
    return 0


def _build_parser(now: datetime) -> ArgumentParser:
    parser = ArgumentParser("tillhouse", description="A retail warehouse on PySpark.")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        if handler not in (commands.run_query, commands.build_catalog):
            subparser.add_argument("warehouse", help="the folder of the warehouse")
            subparser.add_argument(
                "--name", help="the prefix of its namespaces in Spark's catalog"
            )
        return subparser

    build_parser = add_command("build", commands.build_all)
    build_parser.add_argument(
        "--force", action="store_true", help="also rebuild what is up to date"
    )
    _add_source_arguments(build_parser, now)
    _add_source_arguments(add_command("update", commands.update), now)

    catalog_parser = add_command("build-catalog", commands.build_catalog)
    catalog_parser.add_argument("catalog", help="the Spark catalog to build in")
    catalog_parser.add_argument(
        "--format", help="the format of new tables (the session's default)"
    )
    catalog_parser.add_argument(
        "--namespaces",
        nargs=3,
        default=LAYERS,
        metavar=LAYERS,
        help="the layers' namespaces",
    )
    _add_source_arguments(catalog_parser, now)

    stage_parser = add_command("stage", commands.run_stage)
    stage_parser.add_argument(
        "stage", choices=[*commands.INGEST_FEEDS, *commands.STAGES]
    )
    for bound in ("first", "last"):
        stage_parser.add_argument(
            f"--{bound}",
            type=date.fromisoformat,
            help=f"the {bound} date for a silver stage to clean",
        )
    _add_source_arguments(stage_parser, now)

    stream_parser = add_command("stream", commands.run_stream)
    mode_group = stream_parser.add_mutually_exclusive_group(required=True)
    mode_group.add_argument(
        "--landing", help="load order deliveries from this landing zone"
    )
    mode_group.add_argument(
        "--update-from", help="keep all tables up to date from this landing zone"
    )
    mode_group.add_argument(
        "--into", choices=commands.STREAMS, help="follow bronze into this table"
    )
    stream_parser.add_argument(
        "--interval", help="keep running, with a batch every so often: '5 minutes'"
    )

    add_command("audit", commands.audit)
    add_command("settle", commands.settle).add_argument(
        "rulings", help="a Parquet table of rulings"
    )

    import_group = add_command(
        "import", commands.import_bronze
    ).add_mutually_exclusive_group(required=True)
    import_group.add_argument("--extract", help="a folder with bronze_<feed>.parquet")
    import_group.add_argument("--namespace", help="a namespace with one table per feed")

    publish_parser = add_command("publish", commands.publish)
    publish_parser.add_argument("catalog", help="the Spark catalog to copy into")
    publish_parser.add_argument(
        "--format", default="iceberg", help="the format of the copies"
    )
    publish_parser.add_argument("--layers", nargs="+", choices=LAYERS, default=["gold"])

    _add_query_subcommands(add_command("query", commands.run_query), now)
    return parser


def _add_source_arguments(parser: ArgumentParser, now: datetime) -> None:
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--landing", help="load the new deliveries in this landing zone"
    )
    source_group.add_argument(
        "--files", help="load customers.csv, products.csv and orders.csv from here"
    )
    parser.add_argument(
        "--date",
        type=date.fromisoformat,
        default=now.date(),
        help="the date of --files (today)",
    )
    parser.add_argument(
        "--hour", type=int, default=now.hour, help="the hour of --files (now, UTC)"
    )


def _add_query_subcommands(parser: ArgumentParser, now: datetime) -> None:
    """Add a subcommand per query, with an option for each query-specific parameter."""
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in all_queries().items():
        subparser = subparsers.add_parser(
            name, help=summary(query), description=query.__doc__
        )
        subparser.add_argument("folder", help="a built warehouse or an extract")
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show otherwise"
        )
        _, _, *parameters = inspect.signature(query).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_OPTION_TYPES[parameter.annotation],
                default=(
                    now.date() if parameter.name == "run_date" else parameter.default
                ),
                help="default: %(default)s",
            )
        subparser.set_defaults(
            query=query, parameters=[parameter.name for parameter in parameters]
        )

"""Command-line interface. Each command runs one job and prints its result as a JSON line, or fails with status 1."""

import json
import logging
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tidewake.cli import analysis, layers, streams, upkeep
from tidewake.cli.options import SESSION_OPTIONS, Run
from tidewake.session import build_session, object_store_options

log = logging.getLogger(__name__)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tidewake",
        description="Turn database change streams into analytics tables.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in (
        *layers.COMMANDS,
        *upkeep.COMMANDS,
        *streams.COMMANDS,
        *analysis.COMMANDS,
    ):
        help_kwargs = {
            "help": command.summary,
            "description": command.summary,
            "epilog": command.epilog,
        }
        subparser = subparsers.add_parser(
            command.name, formatter_class=RawDescriptionHelpFormatter, **help_kwargs
        )
        subparser.set_defaults(command=command)
        for flag, settings in {**command.options, **SESSION_OPTIONS}.items():
            subparser.add_argument(flag, **settings)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    options = object_store_options(args.s3_endpoint) if args.s3_endpoint else {}
    try:
        spark = SparkSession.getActiveSession() or build_session(
            f"tidewake-{args.command.name}", options=options
        )
        result = args.command.action(Run(spark, args))
    except Exception:
        log.exception("%s failed", args.command.name)
        return 1
    print(json.dumps(result, default=str))
    return 0
